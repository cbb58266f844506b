"""Tests for the machine learning models, evaluated on held-out summaries."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from newsloom.learning import forecast, queries, token_model
from newsloom.learning.classifier import TopicClassifier
from newsloom.learning.discovery import TopicMixture
from newsloom.learning.embeddings import similar_words, word_vectors
from newsloom.learning.taggers import EntityTagger, KeywordTagger
from newsloom.schemas import ENTITY_COLUMNS, TABLE_SCHEMAS
from tests import small_feed
from tests.helpers import TOKEN_PATTERN, frame, records, rows, run_library_sql


@pytest.fixture(scope="module")
def samples(folder):
    table = pq.read_table(f"{folder}/annotated_summaries.parquet")
    return [
        {**sample, "tokens": TOKEN_PATTERN.findall(sample["summary"] or "")}
        for sample in records(table)
    ]


@pytest.fixture(scope="module")
def summaries(database, samples):
    """Return all article and sample summaries, keyed by (origin, id)."""
    articles = {
        ("article", row["id"]): row["summary"]
        for row in records(run_library_sql(database, "dedup_first"))
    }
    return articles | {
        ("sample", sample["sample_id"]): sample["summary"] for sample in samples
    }


def index_by_item(df):
    all_rows = records(df)
    rows_by_item = {(row["origin"], row["item_id"]): row for row in all_rows}
    assert len(rows_by_item) == len(all_rows)
    return rows_by_item


def share(outcomes):
    outcomes = list(outcomes)
    return sum(outcomes) / len(outcomes)


def f1(predicted, expected):
    return 2 * len(predicted & expected) / (len(predicted) + len(expected))


def assert_equal_summaries_agree(result, summaries, column):
    values_by_summary = defaultdict(set)
    for item, row in result.items():
        values_by_summary[summaries[item]].add(row[column])
    assert max(map(len, values_by_summary.values())) == 1


def test_classifier_predicts_held_out_topics(
    spark, folder, samples, summaries, tmp_path
):
    result = index_by_item(queries.learn_topic_classifier(spark, folder, str(tmp_path)))
    held_out = [sample for sample in samples if sample["holdout"]]
    train_keys = {
        ("sample", sample["sample_id"]) for sample in samples if not sample["holdout"]
    }
    assert set(result) == set(summaries) - train_keys
    for item, row in result.items():
        assert (
            0 <= row["confidence"] <= 1
            if summaries[item]
            else (row["category"], row["confidence"]) == ("", None)
        )
    assert_equal_summaries_agree(result, summaries, "confidence")
    eval_samples = [
        sample for sample in held_out if sample["category"] and sample["summary"]
    ]
    accuracy = share(
        result["sample", sample["sample_id"]]["category"] == sample["category"]
        for sample in eval_samples
    )
    assert accuracy >= 0.7 and rows(spark.read.parquet(f"{tmp_path}/report")) == [
        (pytest.approx(accuracy),)
    ]


def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path):
    def train_and_predict(held_out_category):
        folder = f"{tmp_path}/{held_out_category}"
        labelled = [
            ("a young star", "sky"),
            ("launch the rocket", "flight"),
            ("", "unused"),
            ("star", None),
        ]
        train_rows = [
            (sample_id, False, text, category, None, None)
            for sample_id, (text, category) in enumerate(labelled)
        ]
        held_out_rows = [(9, True, "Star!", held_out_category, None, None)]
        samples_df = frame(
            spark, TABLE_SCHEMAS["annotated_summaries"], train_rows + held_out_rows
        )
        samples_df.write.parquet(f"{folder}/annotated_summaries.parquet")
        small_feed.items(spark).write.parquet(f"{folder}/feed_articles.parquet")
        return index_by_item(queries.learn_topic_classifier(spark, folder))

    baseline = train_and_predict("flight")
    assert baseline == train_and_predict("novel")
    expected = {("sample", 9): "sky", ("article", 3): "flight", ("article", 8): ""}
    assert {item: baseline[item]["category"] for item in expected} == expected


def test_classifier_requires_labelled_examples(spark):
    with pytest.raises(ValueError, match="no labelled summaries"):
        TopicClassifier.train(
            frame(spark, "summary string, category string", [("", "a"), ("text", None)])
        )


def test_predicts_annotated_topics_when_rules_are_inconclusive(
    spark, folder, database, samples, summaries
):
    result = index_by_item(queries.learn_unmatched_topics(spark, folder))
    rule_results = {
        row["text"]: (row["decided_by"], row["category"])
        for row in records(run_library_sql(database, "summary_topics"))
    }
    inconclusive = {
        item: rule_results[text]
        for item, text in summaries.items()
        if text and rule_results[text][0] != "clear"
    }
    assert {
        item: (row["decided_by"], row["rule_category"]) for item, row in result.items()
    } == inconclusive
    expected = {
        ("sample", sample["sample_id"]): sample["category"]
        for sample in samples
        if sample["category"]
    }
    assert (
        share(
            row["category"] == expected[item]
            for item, row in result.items()
            if item in expected
        )
        >= 0.5
    )


def test_entity_tagger_generalizes_to_unseen_entities(
    spark, folder, samples, summaries, tmp_path
):
    entities = rows(queries.learn_entity_tagger(spark, folder, str(tmp_path)))
    tokens = {
        item: TOKEN_PATTERN.findall(text or "") for item, text in summaries.items()
    }
    spans_per_token = Counter()
    for origin, item_id, start, length, name, label in entities:
        assert (
            name == " ".join(tokens[origin, item_id][start : start + length])
            and label in ENTITY_COLUMNS
        )
        spans_per_token.update(
            (origin, item_id, pos) for pos in range(start, start + length)
        )
    assert max(spans_per_token.values()) == 1

    def get_annotated_spans(holdout):
        return {
            (sample["sample_id"], *span.values()): " ".join(
                sample["tokens"][span["start_pos"] :][: span["n_tokens"]]
            )
            for sample in samples
            for span in sample["spans"] or []
            if sample["holdout"] == holdout and span and span["label"] in ENTITY_COLUMNS
        }

    annotated_keys = {
        ("sample", sample["sample_id"])
        for sample in samples
        if sample["spans"] is not None
    }
    predicted = {
        (item_id, start, n, label)
        for origin, item_id, start, n, _, label in entities
        if (origin, item_id) in annotated_keys
    }
    expected = get_annotated_spans(holdout=True)
    train_names = set(get_annotated_spans(holdout=False).values())
    assert f1(predicted, set(expected)) >= 0.87
    assert (
        share(
            span in predicted
            for span, name in expected.items()
            if name not in train_names
        )
        >= 0.75
    )

    report = records(spark.read.parquet(f"{tmp_path}/report"))
    assert {row["label"] for row in report} == set(ENTITY_COLUMNS)
    for row in report:
        assert row["precision"] == pytest.approx(
            share(span in expected for span in predicted if span[-1] == row["label"])
        )
        assert row["recall"] == pytest.approx(
            share(span in predicted for span in expected if span[-1] == row["label"])
        )


def test_tagger_weights_are_independent_of_parallelism(
    spark, folder, tmp_path, monkeypatch
):
    train_df = spark.read.parquet(f"{folder}/annotated_summaries.parquet").filter(
        "sample_id % 4 = 0"
    )
    weights = []
    for cores in (1, 7):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        weights.append(
            KeywordTagger.train(
                train_df.repartition(cores), f"{tmp_path}/{cores}"
            ).model.weights
        )
    assert abs(weights[0] - weights[1]).max() < 1e-4


def test_shard_count_scales_with_training_set_size(spark, tmp_path, monkeypatch):
    def fit_weights(n_samples, n_shards=None):
        spans_expr = (
            "array(struct(0 AS start_pos, 1 AS n_tokens, 'ORG' AS label)) AS spans"
        )
        samples_df = spark.range(n_samples).selectExpr(
            "id AS sample_id", "'Firm' || id || ' grows' AS summary", spans_expr
        )
        return EntityTagger.train(
            samples_df, f"{tmp_path}/{n_samples}-{n_shards}", n_shards
        ).model.weights

    monkeypatch.setattr(token_model, "EXAMPLES_PER_SHARD", 10)
    assert abs(fit_weights(40) - fit_weights(40, 4)).max() < 1e-6
    auto_sharded_weights = fit_weights(41)
    assert (
        abs(auto_sharded_weights - fit_weights(41, 8)).max()
        < 1e-6
        < abs(auto_sharded_weights - fit_weights(41, 4)).max()
    )


def test_entity_spans_are_built_per_document_without_a_shuffle(spark, capsys):
    classes = ["OTHER", "B_ORG", "I_ORG", "B_LOC", "I_LOC"]
    tag_weights = {
        "Orbital": ("B_ORG", 1),
        "Works": ("I_ORG", 2),
        "Ocean": ("I_LOC", 3),
        "Mars": ("B_LOC", 1),
    }
    weights = np.zeros((2**token_model.FEATURE_BITS, len(classes)), np.float32)
    word_feature_index = token_model._FEATURE_TEMPLATES.index([(token_model._WORD, 0)])
    for word, (tag, weight) in tag_weights.items():
        weights[
            token_model._extract_features(pa.array([[word]]))[word_feature_index],
            classes.index(tag),
        ] = weight
    summaries = [
        "Orbital Works Mars and Orbital",
        "Works Ocean, Works",
        None,
        "",
        "no name",
    ]
    texts_df = frame(
        spark, "id bigint, summary string", list(enumerate(summaries))
    ).coalesce(1)
    tagger = EntityTagger(token_model.TokenModel(classes, weights))
    assert rows(tagger.names(texts_df)) == [
        (0, 0, 2, "Orbital Works", "ORG"),
        (0, 2, 1, "Mars", "LOC"),
        (0, 4, 1, "Orbital", "ORG"),
        (1, 0, 2, "Works Ocean", "LOC"),
        (1, 3, 1, "Works", "ORG"),
    ]
    assert rows(tagger.names(texts_df.filter("id IN (2, 3)"))) == []
    tagger.names(texts_df.union(texts_df)).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_sparse_update_changes_each_indexed_row_once():
    rng = np.random.default_rng(0)
    indices = rng.integers(0, 50, 80)
    matrix = rng.random((50, 7), np.float32)
    unique_indices, inverse = token_model._factorize(indices, np.full(50, 3, np.int32))
    assert (
        sorted(unique_indices) == sorted(set(indices))
        and (unique_indices[inverse] == indices).all()
    )
    updates = rng.random((7, len(unique_indices))).T
    expected = matrix.copy()
    expected[unique_indices] -= updates
    token_model._subtract_rows(matrix, unique_indices, updates)
    assert (matrix == expected).all()


def test_task_computes_attributes_once_per_distinct_token(spark, monkeypatch):
    analysed_tokens = []
    original_attributes = token_model._attributes
    monkeypatch.setattr(
        token_model,
        "_attributes",
        lambda token: analysed_tokens.append(token) or original_attributes(token),
    )
    batch = pa.record_batch({"tokens": [["a", "young", "star"]], "labels": [[0, 2, 1]]})
    initial_weights = spark.sparkContext.broadcast(
        np.zeros((2**token_model.FEATURE_BITS, 3), np.float32)
    )
    list(token_model._train_shard([batch] * 3, initial_weights, seed=0))
    assert sorted(analysed_tokens) == ["", "a", "star", "young"]


def test_logits_are_independent_of_slice_size(monkeypatch):
    token_lists = pa.array(
        [TOKEN_PATTERN.findall(text or "") for text in small_feed.SUMMARIES]
    )
    weights = np.random.default_rng(1).random(
        (2**token_model.FEATURE_BITS, 3), np.float32
    )
    expected = sum(weights[row] for row in token_model._extract_features(token_lists))
    monkeypatch.setattr(token_model, "_TOKENS_PER_SLICE", 5)
    assert (
        token_model._compute_logits(weights, token_model._extract_features(token_lists))
        == expected
    ).all()


def test_keyword_tagger_generalizes_to_unseen_words(spark, folder, samples):
    labelled = [
        s
        for s in samples
        if s["tags"] is not None
        and len(s["tags"]) == len(s["tokens"])
        and all(s["tags"])
    ]
    train_vocabulary = {
        token.lower()
        for sample in labelled
        if not sample["holdout"]
        for token in sample["tokens"]
    }
    expected = {
        (sample["sample_id"], pos, token, tag)
        for sample in labelled
        for pos, (token, tag) in enumerate(zip(sample["tokens"], sample["tags"]))
        if sample["holdout"] and tag in ("NOUN", "ADJ")
    }
    annotated_keys = {("sample", sample["sample_id"]) for sample in labelled}
    predicted = {
        row[1:]
        for row in rows(queries.learn_keyword_tagger(spark, folder))
        if row[:2] in annotated_keys
    }
    assert f1(predicted, expected) >= 0.95
    assert (
        share(
            keyword in predicted
            for keyword in expected
            if keyword[2].lower() not in train_vocabulary
        )
        >= 0.85
    )


def test_taggers_use_context_and_skip_invalid_rows(spark, tmp_path):
    org_spans = [{"start_pos": 0, "n_tokens": 1, "label": "ORG"}, None]
    sentences = [
        {"summary": "the test ended", "tags": ["DET", "NOUN", "VERB"], "spans": []},
        {
            "summary": "Acme will test it",
            "tags": ["PROPN", "AUX", "VERB", "PRON"],
            "spans": org_spans,
        },
        {
            "summary": "they saw the plan",
            "tags": ["PRON", "VERB", "DET", "NOUN"],
            "spans": [],
        },
        {"summary": "they will plan", "tags": ["PRON", "AUX", "VERB"], "spans": []},
        {"summary": "will test", "tags": ["NOUN"]},
        {"summary": "will test", "tags": [None, "NOUN"]},
        {"summary": None, "tags": [], "spans": org_spans},
        {"summary": "", "tags": [], "spans": []},
    ]
    train_rows = [
        {"sample_id": sample_id, **sentence}
        for sample_id, sentence in enumerate(sentences * 40)
    ]
    train_df = frame(spark, TABLE_SCHEMAS["annotated_summaries"], train_rows)
    texts_df = frame(
        spark,
        "id bigint, summary string",
        [(1, None), (2, " "), (None, "Zenith will test the test")],
    )
    assert rows(
        KeywordTagger.train(train_df, f"{tmp_path}/words").keywords(texts_df)
    ) == [(None, 4, "test", "NOUN")]
    assert rows(EntityTagger.train(train_df, f"{tmp_path}/names").names(texts_df)) == [
        (None, 0, 1, "Zenith", "ORG")
    ]


def test_discovered_topics_align_with_annotated_categories(
    spark, folder, samples, summaries
):
    result = index_by_item(queries.discover_topics(spark, folder))
    word_tags = records(pq.read_table(f"{folder}/word_tags.parquet"))
    keywords = {
        row["word"].lower()
        for row in word_tags
        if row["word"] and row["tag"] in ("NOUN", "ADJ")
    }
    assert set(result) == set(summaries)
    for item, row in result.items():
        assert row["n_words"] == len(
            {token.lower() for token in TOKEN_PATTERN.findall(summaries[item] or "")}
            & keywords
        )
        assert (
            (row["topic_no"] is None)
            == (row["topic_words"] is None)
            == (row["n_words"] == 0)
        )
    topics = {
        (row["topic_no"], row["topic_words"])
        for row in result.values()
        if row["n_words"]
    }
    assert sorted(topic_no for topic_no, _ in topics) == list(range(11))
    assert_equal_summaries_agree(result, summaries, "topic_no")

    label_counts = defaultdict(Counter)
    for sample in samples:
        if (
            sample["category"]
            and (row := result["sample", sample["sample_id"]])["n_words"]
        ):
            label_counts[row["topic_no"]][sample["category"]] += 1
    assert (
        sum(max(counts.values()) for counts in label_counts.values())
        / sum(map(Counter.total, label_counts.values()))
        >= 0.45
    )


def test_disjoint_vocabularies_produce_distinct_topics(spark):
    rng = random.Random(0)
    vocabularies = [list("abcdef"), list("uvwxyz")]
    pairs = [
        (doc_id, word)
        for doc_id in range(60)
        for word in rng.sample(vocabularies[doc_id % 2], 4)
    ]
    model = TopicMixture.fit(
        frame(spark, "text int, word string", pairs), "text", n_topics=2
    )
    assert (
        sorted(sorted(words.split(", ")) for words in model.describe(size=6))
        == vocabularies
    )
    unseen_df = frame(
        spark, "text int, word string", [(1, "a"), (1, "new"), (2, "z"), (3, "new")]
    )
    topics = dict(rows(model.assign(unseen_df, "text").select("text", "topic_no")))
    assert {topics[1], topics[2]} == {0, 1} and topics[3] == 0


def test_topic_discovery_runs_until_convergence(spark, monkeypatch):
    rng = random.Random(0)
    deltas = []
    compute_delta = TopicMixture.share_moved_since
    monkeypatch.setattr(
        TopicMixture,
        "share_moved_since",
        lambda *models: deltas.append(compute_delta(*models)) or deltas[-1],
    )
    pairs = [
        (doc_id, str(word))
        for doc_id in range(80)
        for word in rng.sample(range(doc_id % 2 * 5, doc_id % 2 * 5 + 9), 3)
    ]
    TopicMixture.fit(
        frame(spark, "text int, word string", pairs), "text", n_topics=2, tolerance=0.01
    )
    assert len(deltas) > 1 and min(deltas[:-1]) > 0.01 >= deltas[-1]


def test_similar_words_exclude_query_term_and_report_unknown_terms(spark):
    summaries = [
        "Red dust storm",
        "red dust storm!",
        "red dust storm!",
        "blue storm",
        "green",
        None,
    ]
    vectors = word_vectors(frame(spark, "summary string", zip(summaries)))
    lexicon_df = frame(
        spark,
        "category string, term string",
        [("a", "Red-Dust"), ("a", "up"), ("a", "")] * 2,
    )
    assert rows(
        similar_words(lexicon_df, vectors).drop("category").orderBy("term")
    ) == [
        ("", None, None, None),
        ("Red-Dust", 1, "storm", pytest.approx(1 / math.sqrt(3))),
        ("up", None, None, None),
    ]


def test_large_vocabulary_retains_rare_words(spark):
    vectors = word_vectors(
        spark.range(150_000).selectExpr("'a' || id || ' b' || id AS summary")
    )
    lexicon_df = frame(spark, "category string, term string", [("x", "a149999")])
    assert rows(similar_words(lexicon_df, vectors)) == [
        ("x", "a149999", 1, "b149999", pytest.approx(1))
    ]


def test_forecast_follows_trend_without_leaking_future_data(spark):
    def make_articles(category, volumes):
        months = [
            f"{2021 + offset // 12}-{offset % 12 + 1:02d}-15"
            for offset in range(len(volumes))
        ]
        return [
            (category, month)
            for month, volume in zip(months, volumes)
            for _ in range(volume)
        ]

    feed = [
        *make_articles("rising", [*range(1, 25), 500]),
        *make_articles("fading", [40, 30, 20, 10]),
        *make_articles("brand new", [0] * 24 + [7]),
        *make_articles("", [5] * 26),
        ("rising", "not a date"),
    ]
    classified_df = frame(spark, "category string, published_at string", feed)
    result = forecast.forecast_monthly_volume(
        classified_df, date(2021, 1, 1), n_known=24, n_ahead=2
    )
    assert sorted(rows(result)) == [
        ("fading", datetime(2023, 1, 1), 0, 0, 0),
        ("fading", datetime(2023, 2, 1), 0, 0, 0),
        ("rising", datetime(2023, 1, 1), 500, 13, pytest.approx(25)),
        ("rising", datetime(2023, 2, 1), 0, 14, pytest.approx(26)),
    ]


def test_forecast_error_is_within_tolerance(spark, data_root, tmp_path):
    result = records(
        queries.forecast_topic_volume(spark, data_root / "sf0.1", str(tmp_path))
    )
    assert all(
        math.isfinite(row["forecast"]) and row["forecast"] >= 0 for row in result
    )
    error = sum(abs(row["forecast"] - row["actual"]) for row in result) / sum(
        row["actual"] for row in result
    )
    assert error <= 0.4
    assert rows(spark.read.parquet(f"{tmp_path}/report").select("forecast")) == [
        (pytest.approx(error),)
    ]


def test_suggested_words_match_lexicon_term_topic(spark, folder, samples):
    all_rows = records(queries.suggest_lexicon_terms(spark, folder))
    lexicon = records(pq.read_table(f"{folder}/topic_lexicon.parquet"))
    assert {row["term"] for row in all_rows} == {row["term"] for row in lexicon}
    suggestions = [row for row in all_rows if row["word"]]
    assert set(
        Counter((row["category"], row["term"]) for row in suggestions).values()
    ) == {10}
    assert all(
        row["word"] not in TOKEN_PATTERN.findall(row["term"].lower())
        for row in suggestions
    )
    topic_counts = defaultdict(Counter)
    for sample in samples:
        for token in sample["tokens"]:
            topic_counts[token.lower()][sample["category"]] += 1
    eval_rows = [row for row in suggestions if topic_counts[row["word"]]]
    # With eleven topics, the random baseline is about 1/11.
    assert (
        share(
            topic_counts[row["word"]].most_common(1)[0][0] == row["category"]
            for row in eval_rows
        )
        >= 0.4
    )
