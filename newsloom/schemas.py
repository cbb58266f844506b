"""Explicit schemas. Schema inference is avoided because it costs a scan and drifts with the data."""

AUTHORS_TYPE = "array<struct<name: string>>"

ITEM_FIELDS = {
    "id": "bigint",
    "title": "string",
    "summary": "string",
    "news_site": "string",
    "published_at": "string",
    "updated_at": "string",
    "authors": AUTHORS_TYPE,
    "url": "string",
}

ITEM_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in ITEM_FIELDS.items()
)
RECORD_SCHEMA = f"{ITEM_SCHEMA}, type string"
RECORD_WITH_ORIGIN_SCHEMA = (
    f"{RECORD_SCHEMA}, _origin struct<feed: string, response_id: bigint>"
)

# Maps each feed to the record type assigned to its items.
FEED_TYPES = {"articles": "article", "blogs": "blog", "reports": "report"}

# Maps each entity label to the curated column that lists its entity names.
ENTITY_COLUMNS = {
    "ORG": "entity_company",
    "PERSON": "entity_people",
    "LOC": "entity_place",
}
LIST_COLUMNS = [*ENTITY_COLUMNS.values(), "key_words"]
ANNOTATION_COLUMNS = [*LIST_COLUMNS, "category"]

CURATED_COLUMNS = [
    "id",
    "summary",
    "news_site",
    "published_at",
    "updated_at",
    "title",
    "type",
    "author_name",
    *ANNOTATION_COLUMNS,
]

HISTORY_SCHEMA = (
    "id bigint, summary string, news_site string, published_at timestamp, updated_at string, title string, "
    "type string, author_name string, entity_company string, entity_people string, entity_place string, "
    "key_words string, category string, year int"
)

# fetched_at is stored as UTC without a time zone. Declaring it as a timestamp reads the stored value
# unchanged, regardless of the session time zone.
TABLE_SCHEMAS = {
    "feed_articles": f"ingest_seq bigint, {ITEM_SCHEMA}, fetched_at timestamp",
    "feed_pages": (
        "response_id bigint, run_id bigint, feed string, page_offset bigint, page_limit int, "
        "fetched_at timestamp, status_code int, body string"
    ),
    "landing_lines": "line_id bigint, file_name string, line string",
    "topic_lexicon": "priority int, category string, term string, added_on date",
    "gazetteer": "term string, label string",
    "word_tags": "word string, tag string",
    "annotated_summaries": (
        "sample_id bigint, holdout boolean, summary string, category string, tags array<string>, "
        "spans array<struct<start_pos: int, n_tokens: int, label: string>>"
    ),
    "stored_authors": "author_id bigint, author_name string",
    "stored_sites": "site_id bigint, news_site string",
    "stored_categories": "category_id bigint, category string",
    "stored_facts": (
        "author_id bigint, site_id bigint, category_id bigint, "
        "author_count bigint, category_count bigint, site_count bigint"
    ),
}
