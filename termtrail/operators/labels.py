"""Topic labels from the curated directory, with one ``(host, topic, held_out)`` row per host."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def assign_label_split() -> Column:
    """Return ``train`` or ``test`` for hosts with a topic, and ``unlabelled`` otherwise."""
    split = F.when(F.col("held_out"), "test").otherwise("train")
    return F.when(F.isnull("topic"), "unlabelled").otherwise(split)


def get_training_labels(labels: DataFrame) -> DataFrame:
    """Return the ``(host, topic)`` rows in the training split."""
    return labels.filter(assign_label_split() == "train").select("host", "topic")
