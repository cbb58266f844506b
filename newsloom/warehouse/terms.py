"""The term dimension (companies, people, places and keywords) and its article bridge table.

The history stores terms as comma-separated strings, which cannot be split reliably: a name may contain a comma.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_union, expr, inline

from newsloom.enrichment.curate import Dictionaries
from newsloom.operators.joins import join_with_nulls
from newsloom.operators.ranking import number_rows
from newsloom.schemas import ENTITY_COLUMNS
from newsloom.sources.articles import filter_authored_articles
from newsloom.warehouse.dimensions import CATEGORY, SITE
from newsloom.warehouse.star import Star
from newsloom.workspace import write_and_read

TERM_TABLE = "dim_term"
BRIDGE_TABLE = "bridge_article_term"


def rebuild_terms(
    star: Star, articles: DataFrame, dictionaries: Dictionaries
) -> DataFrame:
    """Rebuild the term, site and category dimensions and the bridge table from one materialized article snapshot.

    Returns the bridge table, one row per article and term, joined to each term's ``kind`` and text.
    Sites and categories get the same keys that ``Star.refresh`` assigns for the same articles.
    """
    named_entities = F.filter(
        "entities", lambda entity: entity["label"].isin(*ENTITY_COLUMNS)
    )
    keywords = expr(
        "transform(keywords, word -> struct(lower(word) AS term, 'KEYWORD' AS label))"
    )
    matched = dictionaries.with_matches(
        filter_authored_articles(articles).select("id", "summary", "news_site")
    )
    terms = array_union(named_entities, keywords).alias("terms")
    snapshot = write_and_read(
        dictionaries.lexicon.classify(matched).select(
            "id", SITE.column, CATEGORY.column, terms
        )
    )
    star.rebuild_dimensions(snapshot, [SITE, CATEGORY])

    exploded_terms = inline("terms").alias("term", "kind")
    numbered_terms = number_rows(
        snapshot.select(exploded_terms).distinct(), ["kind", "term"], "term_id"
    )
    term_dim = star.store(
        TERM_TABLE, numbered_terms.selectExpr("int(term_id) AS term_id", "kind", "term")
    )
    for dim in (SITE, CATEGORY):
        snapshot = join_with_nulls(snapshot, star.table(dim.table), [dim.column])
    article_terms = snapshot.select("id", SITE.key, CATEGORY.key, exploded_terms).join(
        term_dim, ["kind", "term"]
    )
    bridge = star.store(
        BRIDGE_TABLE, article_terms.select("id", "term_id", SITE.key, CATEGORY.key)
    )
    return bridge.join(term_dim, "term_id").select(
        "id", "term_id", "kind", "term", SITE.key, CATEGORY.key
    )
