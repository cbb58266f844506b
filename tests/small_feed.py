"""A synthetic ten-item feed and three small dictionaries, with hand-computed expected results."""

import json
from datetime import datetime, timedelta

from newsloom.enrichment.curate import Dictionaries
from newsloom.enrichment.gazetteer import Gazetteer
from newsloom.enrichment.topics import TopicLexicon
from newsloom.enrichment.word_tags import WordTags
from newsloom.schemas import ITEM_FIELDS, TABLE_SCHEMAS
from tests.helpers import frame

TOPICS = {
    "science": ["nasa", "research", "telescope", "galaxy"],
    "missions": ["launch", "rocket", "mission", "mars", "space station"],
    "commercial": ["company", "private", "investors"],
    "astronomy": ["star", "telescope", "galaxy", "nebula"],
    "climate and environment": ["climate change", "solar cycle"],
    "mars exploration": ["mars", "landing", "perseverance"],
}
NAMES = {
    "ORG": ["NASA", "Orbital Works"],
    "PERSON": ["Ada Moreno", "Ken Ito"],
    "LOC": ["Pacific", "Pacific Ocean", "Milky Way", "Mars", "Earth"],
}
WORDS = {
    "NOUN": "research galaxy rocket company investors star nebula change cycle landing dust commission review "
    "telescope station launch",
    "ADJ": "new distant private young solar",
    "VERB": "told covers start watch",
}

# Expected (companies, people, places, keywords, category) for each summary.
ANNOTATIONS = {
    "NASA funds new research on a distant galaxy.": (
        "NASA",
        "",
        "",
        "distant, galaxy, new, research",
        "science",
    ),
    "Orbital Works will launch a rocket over the Pacific Ocean.": (
        "Orbital Works",
        "",
        "Pacific Ocean",
        "launch, rocket",
        "missions",
    ),
    "The private company told investors that Ada Moreno is joining.": (
        "",
        "Ada Moreno",
        "",
        "company, investors, private",
        "commercial",
    ),
    "A young star lights a nebula in the Milky Way.": (
        "",
        "",
        "Milky Way",
        "nebula, star, young",
        "astronomy",
    ),
    "Climate change and the solar cycle interest Ken Ito.": (
        "",
        "Ken Ito",
        "",
        "change, cycle, solar",
        "science",
    ),
    "Perseverance finished its landing on Mars.": (
        "",
        "",
        "Mars",
        "landing",
        "mars exploration",
    ),
    "Dust covers Mars.": ("", "", "Mars", "Dust", "missions"),
    "The commission will start a review.": (
        "",
        "",
        "",
        "commission, review",
        "missions",
    ),
    "A telescope imaged the galaxy.": ("", "", "", "galaxy, telescope", "science"),
    "Ada Moreno and Ken Ito reached the space station.": (
        "",
        "Ada Moreno, Ken Ito",
        "",
        "station",
        "science",
    ),
    "Launch after launch, NASA and Orbital Works watch Earth.": (
        "NASA, Orbital Works",
        "",
        "Earth",
        "Launch, launch",
        "missions",
    ),
    None: ("", "", "", "", ""),
    "": ("", "", "", "", ""),
    " ": ("", "", "", "", "science"),
}
SUMMARIES = list(ANNOTATIONS)
START = datetime(2025, 3, 1)


def item(
    ingest_seq,
    id,
    news_site="Alpha",
    published_at="2025-01-01",
    names=("Ana",),
    summary=0,
    **fields,
):
    """Build an ingested feed record. ``summary`` is either the text or an index into ``SUMMARIES``."""
    return {
        "ingest_seq": ingest_seq,
        "id": id,
        "title": f"Item {id}",
        "summary": SUMMARIES[summary] if isinstance(summary, int) else summary,
        "news_site": news_site,
        "published_at": published_at,
        "updated_at": published_at,
        "authors": None if names is None else [{"name": name} for name in names],
        "fetched_at": START + timedelta(minutes=ingest_seq),
        "type": "article",
        **fields,
    }


ITEMS = [
    item(1, 1, "Alpha", "2024-01-10T08:00:00Z", ["Ana", "Ben"], 0),
    item(2, 2, "Alpha", "2025-01-20T09:00:00Z", ["Ana"], 8),
    item(3, 3, "Beta", "2025-01-31T23:30:00-05:00", ["Ben"], 1),
    item(4, 1, "Beta", "2025-03-01T00:00:00Z", ["Cy"], 2),
    item(5, 4, "Beta", "2025-02-02T00:00:00Z", [], 3),
    item(6, 5, "Beta", "2025-02-03T00:00:00Z", None, 5),
    item(7, 6, "Alpha", "2025-02-04T00:00:00Z", [None], 7),
    item(8, 7, None, "2025-02-05T00:00:00Z", ["Ana"], 4),
    item(9, 8, "Beta", "not a date", ["Ana"], 11),
    item(10, 9, "Alpha", "2025-01-25T00:00:00Z", ["Ana"], 9),
]


def items(spark, rows=None):
    return frame(
        spark,
        f"{TABLE_SCHEMAS['feed_articles']}, type string",
        ITEMS if rows is None else rows,
    )


def make_response(
    response_id,
    results=None,
    status_code=200,
    feed="articles",
    page_offset=0,
    run_id=1,
    **fields,
):
    """Build an API response record with ``results`` in its JSON body."""
    return {
        "response_id": response_id,
        "run_id": run_id,
        "feed": feed,
        "page_offset": page_offset,
        "page_limit": 4,
        "fetched_at": START + timedelta(minutes=response_id),
        "status_code": status_code,
        "body": json.dumps({"count": 10, "results": results}),
        **fields,
    }


def responses(spark, rows=None):
    """Return a DataFrame of the given responses, defaulting to ``ITEMS`` in pages of four."""
    payloads = [{name: record.get(name) for name in ITEM_FIELDS} for record in ITEMS]
    pages = [
        make_response(offset, payloads[offset : offset + 4], page_offset=offset)
        for offset in (0, 4, 8)
    ]
    return frame(spark, TABLE_SCHEMAS["feed_pages"], pages if rows is None else rows)


def tables(spark):
    """Return the lexicon, gazetteer and word tag DataFrames."""
    lexicon_rows = [
        (priority, category, term)
        for priority, (category, terms) in enumerate(TOPICS.items(), 1)
        for term in terms
    ]
    return (
        frame(spark, "priority int, category string, term string", lexicon_rows),
        frame(
            spark,
            TABLE_SCHEMAS["gazetteer"],
            [(term, label) for label, terms in NAMES.items() for term in terms],
        ),
        frame(
            spark,
            TABLE_SCHEMAS["word_tags"],
            [(word, tag) for tag, words in WORDS.items() for word in words.split()],
        ),
    )


def dictionaries(spark):
    lexicon_df, gazetteer_df, word_tags_df = tables(spark)
    return Dictionaries(
        TopicLexicon(lexicon_df), Gazetteer(gazetteer_df), WordTags(word_tags_df)
    )
