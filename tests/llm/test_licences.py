"""Tests for licence scanning against reference SQL and hand-labelled, synthetic notices."""

import math

import duckdb
import pytest

from seepmeter.llm import queries
from seepmeter.llm.licence_templates import Template
from seepmeter.llm.licences import LicenceIndex, licence_word_idf, scan_licences
from seepmeter.llm.statements import BASE_LICENCE_POSITIONS_SQL
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "The apache license (as amended in version 2.0)": ["apache-2.0"],
    f"Apache License {generate_text(1, 30)} 2.0": [],
    "2.0 Apache License": [],
    "the GNU General Public License, version 3.": ["gpl", "gpl-3.0"],
    "GNU Lesser General\nPublic License": ["gpl", "lgpl"],
    "Licensed under CC BY-NC 4.0.": ["cc-by", "cc-by-nc"],
    "// SPDX-License-Identifier: MPL-2.0": ["mpl-2.0"],
    "cc cc by CC_BY all rights reserved": ["cc-by", "reserved"],
    "rights reserved, all general license, by cc, mit der License, éall rights reserved": [],
}


def test_base_licence_positions_match_reference_sql(spark, sample_dir, tmp_path):
    edge_case_df = make_documents_df(
        spark, [(None, text) for text in (*EDGE_CASE_TEXTS[:-1], *NOTICES, *NOTICES)]
    )
    docs = queries.read(spark, sample_dir, "documents").unionByName(
        edge_case_df, allowMissingColumns=True
    )
    with_conflicting_columns(docs).write.parquet(f"{tmp_path}/documents.parquet")
    conn = duckdb.connect()
    conn.read_parquet(f"{tmp_path}/documents.parquet/*.parquet").create_view(
        "documents"
    )
    expected = conn.sql(BASE_LICENCE_POSITIONS_SQL)
    findings_df = queries.licence_findings(spark, str(tmp_path))
    assert_same_rows(collect_rows(findings_df, *expected.columns), expected.fetchall())
    assert findings_df.where(
        "score NOT BETWEEN 0 AND 1 OR (score > 0) <> (labels <> '')"
    ).isEmpty()


def test_templates_require_all_key_phrases_in_order_and_proximity(spark):
    findings = (
        scan_licences(make_documents_df(spark, enumerate(NOTICES)))
        .orderBy("doc_id")
        .collect()
    )
    assert dict(zip(NOTICES, (row.labels for row in findings))) == NOTICES
    assert findings[1].score == 1 > findings[2].score > findings[3].score == 0
    assert [tuple(match) for match in findings[0].matches] == [("mit", 3, 1)]


def test_detects_notice_at_end_of_long_text(spark):
    findings_df = scan_licences(
        make_documents_df(spark, [(1, f"{EDGE_CASE_TEXTS[-1]} All rights reserved")])
    )
    assert collect_rows(findings_df, "n_words", "n_base", "last_word") == [
        (70_003, 1, 70_000)
    ]


def test_corpus_idf_determines_indexed_words(spark):
    templates = [Template("own", "{free for all uses}")]
    docs = make_documents_df(
        spark, enumerate(["free free for", "for", "uses free", None])
    )
    idf = licence_word_idf(docs, templates)
    assert idf[b"free"] == pytest.approx(math.log(5 / 3) + 1)
    assert LicenceIndex(templates, idf).postings.keys() == {b"all", b"uses"}


def test_handles_empty_input_and_rejects_template_without_key_phrase(spark):
    assert scan_licences(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="key phrase"):
        scan_licences(
            make_documents_df(spark, []), [Template("vague", "anything goes")]
        )
