"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Its
result is written to Parquet and read back, so losing an executor recomputes at most the current
stage. All stages except the last return input rows unmodified, including any extra columns. Empty
input produces empty output, and null ids sort last.
"""

from pyspark.sql import DataFrame, SparkSession

from termtrail.llm import recipe
from termtrail.llm.exact_dedup import drop_exact_duplicates
from termtrail.llm.jaccard_join import drop_near_duplicates
from termtrail.llm.language_id import drop_rejected, train_language_model
from termtrail.llm.mixing import mix_sources, assign_cyclic_weights
from termtrail.sources.tables import read_table
from termtrail.storage.scratch import materialize_compressed, workspace


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages learned from the labelled documents.

    Texts that are null, empty or contain no letters are also dropped. Unlabelled and duplicate
    rows are classified by their text.
    """
    return drop_rejected(docs, train_language_model(docs.filter(~recipe.held_out())))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents ignoring whitespace, keeping the longest, then the smallest id.

    Null and empty texts are treated as equal. Duplicate rows are reduced to one.
    """
    return drop_exact_duplicates(docs, recipe.exact_dedup_key(), recipe.longest_first())


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates.

    Texts without words are not clustered. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, width=5, percent=80)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Upsampled copies keep their id.

    Null counts as a separate source, texts without words are dropped, and duplicate rows are
    sampled individually.
    """
    weights = assign_cyclic_weights(docs, recipe.SOURCE_WEIGHTS)
    return mix_sources(docs, weights, recipe.MIX_TOTAL, recipe.MAX_REPEATS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row of the mix, then decode it so that the token ids can be audited.

    Null and empty texts have no tokens. Duplicate rows each produce an output row.
    """
    return recipe.round_trip(docs, "id_bytes")


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_exact_copy),
    ("jaccard_join", keep_one_near_copy),
    ("source_mix", mix_to_weights),
    ("byte_bpe", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    *prep_stages, (_, final_stage) = STAGES
    with workspace(spark) as materialize:
        for _, stage in prep_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize_compressed(final_stage(spark, docs, sf_dir))
