"""Word vectors built from the summaries, used to suggest new lexicon terms.

A word's vector has one component per distinct summary, so similarity is topical rather than syntactic.
Vectors are stored as sparse table rows, and a term is compared only with the words it co-occurs with.
The computation is fully distributed and scales to any vocabulary size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, count, explode, expr, xxhash64

from newsloom.functions.text import lower_words
from newsloom.operators.ranking import top_per_group
from newsloom.workspace import write_and_read


def word_vectors(articles_df: DataFrame) -> DataFrame:
    """Materialize one row per lowercase ``word`` and ``context`` it occurs in. Summaries are deduplicated first."""
    summaries_df = articles_df.select("summary").dropna().distinct()
    words = explode(array_distinct(lower_words("summary")))
    return write_and_read(
        summaries_df.select(xxhash64("summary").alias("context"), words.alias("word"))
    )


def similar_words(
    lexicon_df: DataFrame, vectors_df: DataFrame, top_n: int = 10, min_shared: int = 2
) -> DataFrame:
    """For each lexicon term, return the other words from ``word_vectors`` with the highest ``similarity``.

    Uses cosine similarity of mean-centred vectors, since their common direction reflects frequency
    rather than meaning. A phrase is represented by the sum of its words' unit vectors. Words that share
    fewer than ``min_shared`` contexts with the term may co-occur by chance, so they rank last. A term
    with no suggestions keeps one row, with a null word.
    """
    n_contexts = float(vectors_df.select("context").distinct().count())
    frequencies_df = write_and_read(
        vectors_df.groupBy("word").agg(count("*").cast("double").alias("frequency"))
    )
    terms_df = lexicon_df.select("category", "term").distinct()
    term_words_df = terms_df.select(
        "term", explode(lower_words("term")).alias("word")
    ).distinct()

    by_term_context = vectors_df.join(
        term_words_df.join(frequencies_df, "word"), "word"
    ).groupBy("term", "context")
    # Decimal sums are order-independent, so ties are broken deterministically across runs.
    components_df = write_and_read(
        by_term_context.agg(
            expr("sum(cast(1 / sqrt(frequency) AS decimal(8, 7))) AS weight")
        )
    )
    moments_df = components_df.groupBy("term").agg(
        expr("sum(weight) AS total"), expr("sum(weight * weight) AS squares")
    )
    dot_products_df = (
        components_df.join(vectors_df, "context")
        .groupBy("term", "word")
        .agg(expr("sum(weight) AS product"), expr("count(*) AS n_shared"))
        .join(term_words_df, ["term", "word"], "left_anti")
    )
    variance_product_sql = f"({n_contexts}D * squares - total * total) * ({n_contexts}D - frequency) * frequency"
    similarity = expr(
        f"try_divide({n_contexts}D * product - total * frequency, sqrt(greatest({variance_product_sql}, 0)))"
    )
    scored_df = (
        dot_products_df.join(frequencies_df, "word")
        .join(moments_df, "term")
        .withColumn("similarity", similarity)
    )
    top_words_df = top_per_group(
        scored_df, ["term"], f"n_shared < {min_shared}, similarity DESC, word", top_n
    )
    return terms_df.join(top_words_df, "term", "left").select(
        "category", "term", "rank_no", "word", "similarity"
    )
