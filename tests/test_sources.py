"""Tests for reading inputs and committing outputs."""

import csv
import gzip
import json
import random

import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col, concat, desc, isnotnull, lit, when

from shelfscope.jobs import review_reports
from shelfscope.plans.shared_sql import validated_records
from shelfscope.schemas import (
    EXPORT_NAMES,
    PRODUCT_CSV,
    PRODUCTS,
    PRODUCTS_RAW,
    REVIEW_CSV,
    REVIEWS,
    TRAIN_EXAMPLES,
    InputError,
)
from shelfscope.sources.csv_blocks import trace_blocks
from shelfscope.sources.csv_files import read_csv
from shelfscope.sources.store import Store, save_table
from shelfscope.sources.tables import open_input, open_records
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    make_dataframe,
    read_rows,
)

SHORT_REVIEWS = REVIEWS.select(["reviewer_id", "review_text", "overall"])


def test_each_csv_file_is_parsed_with_its_own_header(spark, tmp_path):
    # The invalid number and the rows with too few or too many fields are synthetic.
    files = {
        "plain.csv": (
            'reviewer_id,review_text,overall\n007,"a ""b"", c\\",5\nN/A, padded ,\nu,,five\nshort\n'
        ),
        "export [2].csv": '\N{BOM}overall,extra,reviewerID,reviewText\r\n1e0,x,u2,"two\nlines"\r\n',
        "twice.csv": '"reviewer_id","reviewer_id"\n"u3","no"\n"u5","no","too wide"\n',
        "header-only.csv": "overall\n",
        "empty.csv": "",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(b"overall,reviewer_id\n2,u4\n")
    )
    result = read_csv(spark, str(tmp_path), SHORT_REVIEWS)
    assert sorted(result.rejected.select("reason", "record_text").collect()) == [
        ("bad_number", "u,,five"),
        ("field_count", '"u5","no","too wide"'),
        ("field_count", "short"),
    ]
    assert_same_rows(
        result.rows.collect(),
        [
            ("007", 'a "b", c\\', 5.0),
            (None, " padded ", None),
            ("u2", "two\nlines", 1.0),
            ("u3", None, None),
            ("u4", None, 2.0),
        ],
    )


@pytest.fixture
def tiny_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_fields_are_preserved_across_file_splits(
    spark, tmp_path, tiny_blocks, line_end
):
    rng = random.Random(8)
    alphabet = '"",,\n\nab\\é'
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(1, 12))) for _ in range(400)]
    texts[100] = "a field longer than many blocks\n" * 50
    rows = [(texts[i - 1], text, float(i)) for i, text in enumerate(texts)]
    with open(tmp_path / "r.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [SHORT_REVIEWS.columns, *rows]
        )
    actual_df = open_input(spark, str(tmp_path), SHORT_REVIEWS)
    assert_same_rows(actual_df.collect(), rows)


@pytest.mark.parametrize("block_size", ["3k", "128m"])
@pytest.mark.parametrize(
    ("source", "table"), [(REVIEW_CSV, REVIEWS), (PRODUCT_CSV, PRODUCTS_RAW)]
)
def test_malformed_files_yield_exactly_the_valid_records(
    spark, shop, tmp_path, tiny_blocks, block_size, source, table
):
    spark.conf.set("spark.sql.files.maxPartitionBytes", block_size)
    for record in sorted(
        read_rows(shop, source), key=lambda record: record["record_no"]
    ):
        with open(
            tmp_path / record["file_name"], "a", newline="", encoding="utf-8"
        ) as file:
            file.write(record["record_text"] + "\n")
    columns = ", ".join(table.columns)
    expected_sql = (
        f"SELECT {columns} FROM {validated_records(source, table)} WHERE reason IS NULL"
    )
    assert_matches_sql(open_input(spark, str(tmp_path), table), shop, expected_sql)


def test_reports_count_and_quarantine_truncated_record(spark, tmp_path):
    # The malformed records are synthetic.
    lines = [f'u{i},P{i % 10},"fine, really",5' for i in range(1000)]
    lines[10] = 'u10,P0,"cut off'
    reviews_path, products_path, output = (
        tmp_path / name for name in ("r.csv", "p.csv", "out")
    )
    reviews_path.write_text("\n".join(["reviewerID,asin,reviewText,overall", *lines]))
    products_path.write_text("asin,price\nP0,2\nasin,price\nP1,4\n")
    reviews_path = str(reviews_path)
    products_path = str(products_path)
    store = Store(spark, str(output))

    report = review_reports.reviewer_report(spark, reviews_path, store.folder).collect()
    assert {row.metric: row.n for row in report}["avg_ratings"] == 999
    counts = {
        "sound": 999,
        "no_header": 0,
        "bad_quoting": 1,
        "field_count": 0,
        "bad_number": 0,
    }
    assert store.read_json("records.json") == {"reviews": counts}
    count_stats = review_reports.product_review_count_report(
        spark, reviews_path, store.folder
    ).first()
    assert (count_stats.n, count_stats.minimum, count_stats.maximum) == (10, 99, 100)
    for job in (review_reports.quality_audit, review_reports.delivery_reports):
        assert ("q3", "mean", 3.0) in job(
            spark, reviews_path, products_path, store.folder
        ).collect()
        quarantine_df = store.read_latest("quarantine", "record_no long, reason string")
        assert sorted(quarantine_df.collect()) == [
            (2, "bad_number"),
            (11, "bad_quoting"),
        ]
    assert store.read_json("reviewer_report.json")["avg_ratings"]["count"] == 999
    assert store.read_json("quality_audit.json") == store.read_json("report.json")


def test_truncated_record_does_not_corrupt_adjacent_records(
    spark, tmp_path, tiny_blocks
):
    # The malformed records are synthetic.
    texts = [
        "a,b",
        '1,"cut off',
        "2,bare",
        '3,"quoted"',
        '4,12" rule',
        '5,"two\n\nlines"',
        "",
    ] * 20
    texts.append('6,"cut off at the end')
    (tmp_path / "r.csv").write_text("\n".join(texts))
    actual = sorted(open_records(spark, str(tmp_path)).collect())
    assert [row.record_text for row in actual] == texts
    assert [row.record_no for row in actual[:8]] == [0, 1, 2, 3, 4, 5, 8, 9]


@pytest.mark.parametrize("batch_rows", [1, 7, 1000])
def test_quote_state_across_batches_matches_sequential_scan(batch_rows):
    rng, lines, expected = random.Random(3), [], []
    for file_name, block, num_lines in [
        ("a", 0, 40),
        ("a", 900, 1),
        ("b", 900, 25),
        ("c", 0, 60),
    ]:
        states = {
            "if_outside": {"open": False, "start": None},
            "if_inside": {"open": True, "start": None},
        }
        for index in range(num_lines):
            line = {"file_name": file_name, "block": block, "line": str(index)}
            flags = {
                name: rng.random() < 0.7
                for name in ("opens", "keeps_open", "continues")
            }
            states = {
                name: {
                    "open": flags["keeps_open" if prev["open"] else "opens"],
                    "start": (
                        prev["start"] if prev["open"] and flags["continues"] else index
                    ),
                }
                for name, prev in states.items()
            }
            lines.append(line | flags)
            expected.append(line | {"index": index} | states)
    batches = pa.Table.from_pylist(lines).to_batches(batch_rows)
    traced_batches = trace_blocks(iter([batches[0][:0], *batches]))
    assert pa.Table.from_batches(traced_batches).to_pylist() == expected


def test_rejects_csv_without_header(spark, tmp_path):
    (tmp_path / "r.csv").write_text("u1,fine,5\n")
    with pytest.raises(InputError, match="names none of"):
        open_input(spark, str(tmp_path), SHORT_REVIEWS)


def test_record_validation_is_independent_of_selected_columns(spark, tmp_path):
    # The invalid number is synthetic.
    (tmp_path / "r.csv").write_text("unix_review_time,overall\nnoon,4\n1,5\n")
    assert open_input(spark, str(tmp_path), REVIEWS.select(["overall"])).collect() == [
        (5.0,)
    ]


def test_product_csv_parses_typed_nested_columns(spark, tmp_path):
    with open(tmp_path / "p.csv", "w", newline="") as file:
        csv.writer(file).writerows(
            [["asin", "salesRank"], ["A", {"Kids' Art": 3}], ["B", "{"]]
        )
    actual_df = open_input(
        spark, str(tmp_path / "p.csv"), PRODUCTS.select(["asin", "sales_rank"])
    )
    assert actual_df.collect() == [("A", {"Kids' Art": 3}), ("B", None)]


def test_csv_training_examples_preserve_numeric_precision(spark, tmp_path):
    (tmp_path / "e.csv").write_text(
        'example_id,features\n9007199254740993,"[1, -2.5e-1]"\n'
    )
    actual = open_input(spark, str(tmp_path), TRAIN_EXAMPLES).collect()
    assert actual == [(2**53 + 1, [1.0, -0.25], None)]


def test_parquet_supports_export_column_names_and_mllib_vectors(spark, tmp_path):
    reviews_df = make_dataframe(
        spark, REVIEWS, [{"reviewer_id": "u1", "unix_review_time": 1.0}]
    )
    reviews_df.withColumnsRenamed(EXPORT_NAMES).write.parquet(f"{tmp_path}/reviews")
    assert (
        open_input(spark, f"{tmp_path}/reviews", REVIEWS).collect()
        == reviews_df.collect()
    )

    examples_df = make_dataframe(
        spark, TRAIN_EXAMPLES, [{"example_id": 1, "features": [1.0, 2.0]}, {}]
    )
    vector_col = when(isnotnull("features"), array_to_vector(col("features")))
    examples_df.withColumn("features", vector_col).write.parquet(f"{tmp_path}/examples")
    actual_df = open_input(spark, f"{tmp_path}/examples", TRAIN_EXAMPLES)
    assert_same_rows(actual_df.collect(), examples_df.collect())


def test_error_lists_all_schema_mismatches(spark, tmp_path):
    spark.range(1).select(col("id").alias("overall")).write.parquet(f"{tmp_path}/t")
    with pytest.raises(
        InputError, match="review_text is missing.*overall is bigint, not double"
    ):
        open_input(spark, f"{tmp_path}/t", SHORT_REVIEWS)


@pytest.mark.parametrize("name", ["", "absent", "*.csv"])
def test_rejects_path_without_files(spark, tmp_path, name):
    with pytest.raises(InputError, match="holds no files"):
        open_input(spark, str(tmp_path / name), REVIEWS)


def test_interrupted_commit_is_not_visible_to_readers(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    assert store.read_latest("numbers", "id long").collect() == []
    save_table(spark.range(1), str(tmp_path), "numbers")
    with pytest.raises(KeyboardInterrupt), store.commit() as txn:
        txn.write_table("numbers", spark.range(5))
        raise KeyboardInterrupt
    assert store.commits() == [0]
    assert save_table(spark.range(2), str(tmp_path), "numbers").count() == 2
    assert store.read("numbers", "id long").count() == 3


def test_existing_commit_cannot_be_overwritten(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.commit(0) as txn:
        txn.write_json("note.json", "first")
    with pytest.raises(FileExistsError), store.commit(0) as txn:
        txn.write_json("note.json", "second")
    assert store.read_json("note.json") == "first"


def test_write_json_streams_dataframes_in_order(spark, tmp_path):
    ids_df = spark.range(0, 30_000, numPartitions=5).orderBy(desc("id"))
    pairs_df = ids_df.select(concat(lit('é"'), "id"), "id")
    store = Store(spark, str(tmp_path))
    literals = {"none": {}, "some": [None, {"a": 1.5}]}
    with store.commit() as txn:
        txn.write_json(
            "d.json",
            literals | {"list": ids_df, "map": pairs_df, "no": ids_df.limit(0)},
        )
    ids_desc = list(range(30_000))[::-1]
    expected = literals | {
        "list": ids_desc,
        "map": {f'é"{n}': n for n in ids_desc},
        "no": [],
    }
    text = (tmp_path / "commit-000000/d.json").read_text(encoding="utf-8")
    assert text == json.dumps(expected, indent=2, ensure_ascii=False) + "\n"
