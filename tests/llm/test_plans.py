"""Tests for the built-in corpus jobs and the pipeline, run on the test tables."""

import hashlib
import html
import re
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from orderloom.llm import plans, statements
from orderloom.llm.__main__ import main
from orderloom.sources.tables import store_table
from tests.helpers import assert_same_rows
from tests.llm.corpus import collect_by_id, make_documents


def read_column_by_id(folder, table_name, column_name):
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist(), strict=True))


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize(
    "plan", [plans.exact_duplicate_groups, plans.near_duplicate_groups]
)
def test_plan_matches_sql(spark, medium_dir, plan):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{medium_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(getattr(statements, plan.__name__.upper())).to_arrow_table()
    assert_same_rows(plan(spark, medium_dir).toArrow(), expected)


def test_checksums_match_reference_token_ids(spark, small_dir, library_ids):
    ids = {
        doc_id: library_ids(text)
        for doc_id, text in read_column_by_id(small_dir, "documents", "text").items()
    }
    written = collect_by_id(plans.token_file_contents(spark, small_dir))
    assert {doc_id: row.ids_crc32 for doc_id, row in written.items()} == {
        key: checksum(ids[key]) for key in ids
    }
    for piece in plans.packed_pieces(spark, small_dir).collect():
        assert piece.ids_crc32 == checksum(
            ids[piece.doc_id][piece.start : piece.start + piece.length]
        )


def test_extracts_article_blocks_from_every_page(spark, medium_dir):
    result = collect_by_id(plans.page_texts(spark, medium_dir))
    for page_id, page_html in read_column_by_id(medium_dir, "pages", "html").items():
        parts = re.split(
            "</?(?:h1|p)>", re.search("(?s)<article>(.*)</article>", page_html)[1]
        )
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<br?>", "", part)).split())
                    for part in parts
                ),
            )
        )
        assert (result[page_id].text, result[page_id].n_chars) == (text, len(text))


def test_secret_findings_are_sorted_by_start_and_kind(spark, tmp_path):
    # Both keys are fake test credentials.
    text = "q7Zk2LmX9vTb4RwY8cHn3JdP6sGf1AeU token=9f86d081884c7d659a2feaa0c55ad015"
    store_table(make_documents(spark, [text]), str(tmp_path), "documents.parquet")
    pattern_findings = "assign:33:71,hex:39:71"
    expected = (
        0,
        1,
        0,
        1,
        hashlib.sha256(pattern_findings.encode()).hexdigest(),
        f"random:0:32,{pattern_findings}",
    )
    assert plans.secret_findings(spark, str(tmp_path)).collect() == [expected]


def test_most_documents_pass_repetition_filter_and_all_round_trip(spark, small_dir):
    assert (
        0.7
        < np.mean(
            [row.kept for row in plans.repetition_verdicts(spark, small_dir).collect()]
        )
        < 1
    )
    assert {
        row.round_trip for row in plans.piece_encodings(spark, small_dir).collect()
    } == {True}


def test_cli_blocks_blocklisted_url(spark, small_dir, tmp_path):
    (tmp_path / "list.txt").write_text(read_column_by_id(small_dir, "pages", "url")[3])
    main(
        [
            "--save",
            f"{tmp_path}/verdicts",
            "url_verdicts",
            small_dir,
            f"{tmp_path}/list.txt",
        ]
    )
    assert collect_by_id(
        spark.read.parquet(f"{tmp_path}/verdicts").where("verdict = 'block'")
    ).keys() == {3}
