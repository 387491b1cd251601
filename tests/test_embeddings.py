"""Test embeddings by topic similarity, and nearest-neighbor search against brute force."""

from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from shelfscope.jobs import model_reports
from shelfscope.operators import embeddings, nearest, similarity
from shelfscope.operators.embeddings import WordSettings
from shelfscope.operators.reshape import create_local_dataframe
from shelfscope.plans import reports, representations
from shelfscope.schemas import PRODUCT_PROCESSED
from shelfscope.sources.reports import load_report
from shelfscope.sources.tables import load, table_path
from tests.helpers import assert_same_rows, make_dataframe, read_rows, write_tables

VECTOR_SCHEMA = "word string, word_vector array<double>"


@pytest.fixture(scope="module")
def categories_of_word(shop):
    return count_categories(shop)


def count_categories(data_dir):
    """Count the occurrences of each vocabulary word per category."""
    counts = defaultdict(Counter)
    for row in read_rows(data_dir, PRODUCT_PROCESSED):
        for word in [] if row["title"] is None else row["title"].lower().split(" "):
            counts[word][row["category"]] += 1
    return {word: counter for word, counter in counts.items() if counter.total() >= 100}


def cosine_similarity_matrix(vectors):
    matrix = np.array(list(vectors))
    matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)
    return matrix @ matrix.T


def topic_similarity_gap(vectors, topics):
    """Return the mean within-topic cosine similarity minus the between-topic mean."""
    scores = cosine_similarity_matrix(vectors)
    topics = np.array(topics, dtype=object)
    same_topic = topics[:, None] == topics
    return (
        scores[same_topic & ~np.eye(len(topics), dtype=bool)].mean()
        - scores[~same_topic].mean()
    )


def assert_nearest_neighbors(rows, vectors, words):
    word_index = {word: i for i, word in enumerate(vectors)}
    scores = cosine_similarity_matrix(vectors.values())
    matches_by_word = defaultdict(list)
    for row in sorted(rows):
        matches_by_word[row.word].append(row)
        score = scores[word_index[row.word], word_index[row.synonym]]
        assert row.similarity == pytest.approx(score, abs=1e-9)
    assert matches_by_word.keys() == set(words)
    for word, matches in matches_by_word.items():
        top_scores = np.sort(np.delete(scores[word_index[word]], word_index[word]))[
            ::-1
        ][:10]
        assert [match.similarity for match in matches] == pytest.approx(
            top_scores, abs=1e-9
        )
        assert [match.rank for match in matches] == list(range(1, len(top_scores) + 1))
        assert len({word, *(match.synonym for match in matches)}) == len(top_scores) + 1


def test_default_settings_separate_topics_at_10x_scale(spark, shop):
    large_data_dir = str(Path(shop).with_name("sf0.1"))
    top_category = {
        word: counts.most_common(1)[0]
        for word, counts in count_categories(large_data_dir).items()
    }
    rows = representations.title_word_vectors(spark, large_data_dir).collect()
    assert sorted(row.word for row in rows) == sorted(top_category)
    topical_rows = [
        row for row in rows if top_category[row.word][1] > 0.9 * row.occurrences
    ]
    assert (
        topic_similarity_gap(
            [r.word_vector for r in topical_rows],
            [top_category[r.word][0] for r in topical_rows],
        )
        > 0.3
    )


def test_trains_every_word_when_frequencies_are_tied(spark, either_scale):
    topics = [[f"t{topic}w{word}" for word in range(4)] for topic in range(50)]
    rows = [{"asin": str(i), "title": " ".join(topics[i % 50])} for i in range(5000)]
    titles_df = make_dataframe(spark, PRODUCT_PROCESSED, rows)
    settings = WordSettings(titles_per_block=1000)
    vectors_df = embeddings.learn_word_vectors(titles_df, settings)
    vectors = dict(vectors_df.select("word", "word_vector").collect())
    neighbor_indices = np.argsort(
        -cosine_similarity_matrix(vectors[word] for topic in topics for word in topic)
    )[:, :4]
    assert (neighbor_indices // 4 == np.arange(200)[:, None] // 4).all()


def test_word_vectors_depend_on_seed_but_not_partitioning(spark, shop):
    titles_df = load(spark, shop, PRODUCT_PROCESSED)

    def train_vectors(df, seed):
        settings = WordSettings(dimensions=4, seed=seed, titles_per_block=500)
        return sorted(embeddings.learn_word_vectors(df, settings).collect())

    assert (
        train_vectors(titles_df.repartition(7), 1)
        == train_vectors(titles_df, 1)
        != train_vectors(titles_df, 2)
    )


def test_clustered_search_is_exact_and_prunes_most_pairs():
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(60, 16)).repeat(300, axis=0) + rng.normal(
        0, 0.2, (18_000, 16)
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    index = nearest.ClusteredVectors(matrix)
    queries = matrix[::40]
    _, top_scores = index.search(queries, np.full(len(queries), -2.0), 10)
    assert np.sort(top_scores) == pytest.approx(np.sort(queries @ matrix.T)[:, -10:])
    assert index.pairs_scored < 0.2 * len(queries) * len(matrix)


def test_synonyms_are_exact_neighbors_and_share_topics(spark, shop, categories_of_word):
    rows = representations.word_synonyms(spark, shop).collect()
    assert_nearest_neighbors(
        rows, {row.word: row.word_vector for row in rows}, categories_of_word
    )
    topic = {
        word: counts.most_common(1)[0][0] for word, counts in categories_of_word.items()
    }
    random_baseline = np.mean(
        [topic[a] == topic[b] for a in topic for b in topic if a != b]
    )
    assert (
        np.mean([topic[row.word] == topic[row.synonym] for row in rows])
        > 2 * random_baseline
    )


@pytest.mark.parametrize("dimensions", [2, 16])
def test_synonym_search_matches_brute_force(spark, either_scale, dimensions):
    matrix = np.random.default_rng(5).normal(size=(300, dimensions))
    matrix[:100] = matrix[0]
    matrix[100:103] = 0
    vectors = {f"w{i}": vector for i, vector in enumerate(matrix.tolist())}
    vectors_df = create_local_dataframe(spark, vectors.items(), VECTOR_SCHEMA)
    assert_nearest_neighbors(
        similarity.find_all_synonyms(vectors_df).collect(), vectors, vectors
    )
    query_words = ["w0", "w100", "w200"]
    assert_nearest_neighbors(
        similarity.find_synonyms(vectors_df, [*query_words, "other"]).collect(),
        vectors,
        query_words,
    )


def test_title_vectors_average_over_all_tokens(spark, either_scale):
    titles = {
        "1": "Red piano",
        "2": "PIANO red",
        "3": "red red  x",
        "4": "x",
        "5": None,
        "6": "",
    }
    titles_df = make_dataframe(
        spark, PRODUCT_PROCESSED, [{"asin": a, "title": t} for a, t in titles.items()]
    )
    vectors = {"red": [4.0, 0.0], "piano": [0.0, 2.0], "": [4.0, 4.0]}
    vectors_df = create_local_dataframe(spark, vectors.items(), VECTOR_SCHEMA)
    assert_same_rows(
        embeddings.embed_titles(titles_df, vectors_df, 2).collect(),
        [
            ("1", 2, 2, [2.0, 1.0]),
            ("2", 2, 2, [2.0, 1.0]),
            ("3", 4, 3, [3.0, 1.0]),
            ("4", 1, 0, [0.0, 0.0]),
            ("5", 0, 0, [0.0, 0.0]),
            ("6", 1, 1, [4.0, 4.0]),
        ],
    )


def test_title_vectors_cluster_by_category(spark, shop):
    category_by_asin = {
        row["asin"]: row["category"] for row in read_rows(shop, PRODUCT_PROCESSED)
    }
    rows = representations.title_vectors(spark, shop).collect()
    assert sorted(row.asin for row in rows) == sorted(category_by_asin)
    in_vocab_rows = [row for row in rows if row.known_tokens]
    assert (
        topic_similarity_gap(
            [r.title_vector for r in in_vocab_rows],
            [category_by_asin[r.asin] for r in in_vocab_rows],
        )
        > 0.1
    )


def test_report_flags_out_of_vocabulary_word(
    spark, shop, tmp_path, caplog, categories_of_word
):
    titles_path = table_path(shop, PRODUCT_PROCESSED)
    words = ["piano", "harpsichord", "rice"]
    rows = model_reports.title_embedding_report(
        spark, titles_path, str(tmp_path), words
    ).collect()
    assert Counter(row.query_word for row in rows) == {
        "piano": 10,
        "harpsichord": 1,
        "rice": 10,
    }
    assert ("harpsichord", 0, None, None, 4000, len(categories_of_word)) in rows
    assert "'harpsichord' has no synonyms" in caplog.text

    report = load_report(spark, str(tmp_path))
    synonym_keys = ["word_0_synonyms", "word_1_synonyms", "word_2_synonyms"]
    assert list(report) == ["count_total", "size_vocabulary", *synonym_keys]
    assert report["word_1_synonyms"] == []
    piano_synonyms = [
        [r.synonym, r.similarity] for r in sorted(rows) if r.query_word == "piano"
    ]
    assert report["word_0_synonyms"] == piano_synonyms
    topics = [
        categories_of_word[w].most_common(1)[0][0]
        for w in ("piano", piano_synonyms[0][0])
    ]
    assert topics[0] == topics[1]


@pytest.mark.parametrize(
    ("title", "size"), [(None, 0), ("piano", 1), ("piano rice", 2)]
)
def test_tiny_vocabularies(spark, tmp_path, title, size):
    rows = [{"asin": str(i), "title": title} for i in range(100)]
    data_dir = write_tables(
        tmp_path, product_processed=[*rows, {"asin": "x", "title": "rare"}]
    )
    vectors = representations.title_word_vectors(spark, data_dir).collect()
    assert len(vectors) == size and all(any(row.word_vector) for row in vectors)
    assert representations.word_synonyms(spark, data_dir).count() == size * (size - 1)
    assert ("x", 1, 0, [0.0] * 16) in representations.title_vectors(
        spark, data_dir
    ).collect()
    ranks = dict(
        row[:2] for row in reports.title_embedding_report(spark, data_dir).collect()
    )
    assert ranks == {"piano": size // 2, "rice": size // 2, "laptop": 0}
