"""Find semantically similar terms for query expansion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtrail.functions.vectors import unit_vector
from termtrail.learning import semantic_space
from termtrail.learning.nearest import best_matches
from termtrail.storage.scratch import cached, checkpoint


def compute_term_embeddings(
    docs: DataFrame, clicks: DataFrame, dimensions: int = 24
) -> DataFrame:
    """Return ``(name, vector)`` unit embeddings for all terms in documents and distinct queries.

    A text that shares no terms with other texts has a zero vector in the semantic space. It falls
    back to a random vector, which its terms inherit.
    """
    doc_texts = docs.select(F.xxhash64("doc_id").alias("text_id"), "text")
    query_texts = clicks.select("query").distinct().select(F.xxhash64("query"), "query")
    with cached(
        semantic_space.build_text_term_entries(doc_texts.union(query_texts))
    ) as entries:
        space = semantic_space.fit_space(entries, dimensions)
        fallback = semantic_space.random_projection_vector("text_id", dimensions)
        vector = F.when(
            F.exists("vector", lambda x: x != 0), F.col("vector")
        ).otherwise(fallback)
        texts = semantic_space.compute_text_vectors(
            entries, space, dimensions
        ).withColumn("vector", vector)
        terms = semantic_space.compute_term_vectors(entries, texts, "term", dimensions)
        embedding = unit_vector("vector").cast("array<float>")
        return checkpoint(
            terms.select(F.col("term").alias("name"), embedding.alias("vector"))
        )


def find_term_neighbours(
    docs: DataFrame, clicks: DataFrame, k: int = 5, dimensions: int = 24
) -> DataFrame:
    """Return each term's ``k`` nearest neighbours as ``(term, rank, neighbour, cosine)``.

    The semantic space is fitted on both documents and distinct queries. Every term, regardless of
    frequency, gets neighbours and can appear as a neighbour.
    """
    embeddings = compute_term_embeddings(docs, clicks, dimensions)
    self_matches = embeddings.select("name", F.col("name").alias("match"))
    return best_matches(embeddings, embeddings, self_matches, k).select(
        F.col("name").alias("term"),
        "rank",
        F.col("match").alias("neighbour"),
        F.least(F.col("score").cast("double"), F.lit(1.0)).alias("cosine"),
    )
