import re
from random import Random

import pytest
from pyspark.sql import functions as F

from spinmart.llm import quality_rules, tables
from spinmart.llm.quality_rules import (
    Threshold,
    drop_low_quality,
    evaluate_quality,
    quality_verdicts,
)
from tests.llm.support import create_docs_df, paragraph, prose, values, write_table
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)


def assert_counts_equal_sql(spark, data_dir):
    expected = run_sql(data_dir, quality_rules.BASE_COUNTS_SQL)
    assert_same_rows(
        quality_verdicts(spark, str(data_dir)).select(expected.schema.names), expected
    )


def test_edge_case_counts_match_reference_sql(spark, tmp_path):
    rng = Random(1)
    fragments = [
        "a ",
        "a ",
        "b ",
        "a\n",
        "𝄞#\t",
        "\r\n",
        "\v",
        "a\u00a0",
        "\u2028",
        "<|>\f",
        "\n\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(70))) for _ in range(400)]
    texts += [None, "", " \n ", "a " * 5, "a " * 6, "a b c d e " * 40_000]
    docs_df = create_docs_df(spark, [*texts, paragraph(rng, 50_000)])
    assert_counts_equal_sql(
        spark, write_table(tmp_path, "documents", docs_df.union(docs_df.limit(3)))
    )


def test_sample_counts_match_reference_sql(spark, data_root):
    assert_counts_equal_sql(spark, data_root / "sf0.001")


def test_verdicts_match_labels_when_base_rules_pass(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    verdicts_df = quality_verdicts(spark, data_dir).join(
        tables.labels(spark, data_dir), "doc_id"
    )
    outcomes = collect_sorted_rows(verdicts_df, "base_failed", "quality", "kept")
    assert {(quality, kept) for failed, quality, kept in outcomes if not failed} == {
        (0, 0),
        (1, 1),
    }


def test_low_quality_texts_fail_expected_thresholds(spark):
    words = prose(Random(2), 120)
    cases = {
        " ".join(words): [],
        None: ["n_words", "mean_word_length"],
        " ".join(words + words[:20]): ["repeat_word_ratio"],
        " | ".join(words): ["symbols_per_word"],
        " ".join(words[:40]).upper(): ["capital_ratio"],
        " ".join(word for word in words if len(word) > 3): ["stop_word_ratio"],
        "\n".join(f"• {a} {b} {c}" for a, b, c in zip(*[iter(words)] * 3)): [
            "bullet_line_ratio"
        ],
        " ".join(words) + "... \r\n": ["ellipsis_line_ratio"],
        " ".join(words) + "\nmenu" * 4: ["dup_line_ratio"],
    }
    assert values(spark, cases, evaluate_quality("text").failed) == list(cases.values())


def test_custom_thresholds_have_inclusive_bounds(spark):
    thresholds = [
        Threshold("digit_ratio", high=0.5),
        Threshold("n_lines", low=2, from_words=3),
    ]
    failed_rules = values(
        spark, ["a1", "a12", "a b c"], evaluate_quality("text", thresholds).failed
    )
    assert failed_rules == [[], ["digit_ratio"], ["n_lines"]]
    assert values(spark, [None], evaluate_quality("text", []).failed) == [[]]
    with pytest.raises(ValueError, match="charm"):
        evaluate_quality("text", [Threshold("charm", low=1)])


def test_filter_uses_single_scan_and_preserves_columns(spark, data_root):
    docs_df = tables.documents(spark, str(data_root / "sf0.001")).withColumn(
        "verdict", F.lit("mine")
    )
    filtered_df = drop_low_quality(docs_df)
    assert (
        filtered_df.columns == docs_df.columns
        and 0 < filtered_df.count() < docs_df.count()
    )
    assert not re.search("Exchange|Python|Generate", get_physical_plan(filtered_df))
    assert drop_low_quality(docs_df.limit(0)).isEmpty()
