"""Test the physical plan properties that queries need to scale to large tables."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from buyerlens.exports import Exports
from buyerlens.features import rfm, spending, store
from buyerlens.operators import ranking
from buyerlens.operators.dedup import dedup_by_key
from buyerlens.operators.joins import lookup_join
from buyerlens.operators.running import sum_before, with_running_aggregates
from buyerlens.plans import incremental
from buyerlens.quality import queries as quality
from buyerlens.quality.keys import key_audit
from buyerlens.reports import dashboard
from buyerlens.reports import queries as reports
from buyerlens.session import settings
from buyerlens.sources.summaries import settled
from buyerlens.tables import ITEMS, PAYMENTS, PERSON_ID, TABLE_KEYS


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": 2000}):
        return df._jdf.queryExecution().executedPlan().finalPhysicalPlan().toString()


@pytest.fixture
def exports(spark, awkward_shop, spread_out):
    return Exports(spark, awkward_shop)


def test_dedup_partially_aggregates_before_single_shuffle(exports):
    post_shuffle, pre_shuffle = get_final_plan(exports.clean(ITEMS)).split(
        "Exchange hashpartitioning"
    )
    assert "partial_min" in pre_shuffle and "Exchange" not in post_shuffle + pre_shuffle


def test_key_audit_reuses_partitioning_of_cleaned_table(exports):
    plan = get_final_plan(key_audit({ITEMS.name: exports.clean(ITEMS)}, TABLE_KEYS))
    assert plan.count("Exchange hashpartitioning") == 1


def test_running_totals_use_one_partition_per_slice(exports):
    totals = with_running_aggregates(
        exports.purchases(), [PERSON_ID], ["order_id"], earlier=sum_before(lit(1))
    )
    assert (
        re.search(r"Exchange (\w+)", get_final_plan(totals))[1]
        == "shufflepartitionidpassthrough"
    )


def test_feature_table_scans_each_export_once_without_python_udfs(exports):
    plan = get_final_plan(store.build_base_features(exports.feature_inputs()))
    assert plan.count("FileScan") == 5
    assert not re.search("Python|Cartesian|NestedLoop|Window|SinglePartition", plan)


def test_order_totals_are_not_reshuffled_after_customer_join(exports):
    plan = get_final_plan(store.order_totals(exports.feature_inputs()))
    assert re.search(r"Exchange hashpartitioning\((\w+)", plan)[1] == "customer_id"


def test_rfm_scoring_does_not_shuffle_person_rows_to_single_partition(exports):
    plan = get_final_plan(rfm.add_rfm_scores(rfm.rfm_measures(exports.valued_orders())))
    assert not re.search("ntile|Cartesian|NestedLoop", plan)
    assert all(
        "partial_" in child_node
        for child_node in re.findall(r"Exchange SinglePartition.*\n(.*)", plan)
    )


def test_rfm_scoring_passes_read_at_most_three_columns(exports, monkeypatch):
    plans = []
    monkeypatch.setattr(
        ranking, "settled", lambda df: plans.append(get_final_plan(df)) or settled(df)
    )
    rfm.add_rfm_scores(store.build_base_features(exports.feature_inputs()))
    assert [
        columns.count(":")
        for columns in re.findall(r"ReadSchema: struct<(.*)>", "\n".join(plans))
    ] == [2, 3]


def test_quality_report_does_not_clean_exports_twice(spark, exports):
    assert "raw_" not in get_final_plan(quality.quality_report(spark, exports.folder))


def test_basket_and_payment_features_share_one_shuffle_by_person(exports):
    inputs = exports.valid_orders(), exports.clean(ITEMS), exports.clean(PAYMENTS)
    plan = get_final_plan(spending.customer_basket_payment_features(*inputs))
    assert plan.count(f"Exchange hashpartitioning({PERSON_ID}") == 1


def test_report_reads_only_required_tables_and_columns(spark, exports):
    plan = get_final_plan(reports.revenue_by_state(spark, exports.folder))
    assert plan.count("FileScan") == 3 and "order_approved_at" not in plan


def test_top_n_limit_is_applied_before_shuffle(exports):
    plan = get_final_plan(
        dashboard.winback_audience(exports.features(*store.FEATURE_COLUMNS))
    )
    assert re.search(
        r"Exchange hashpartitioning\(customer_state.*\n.*WindowGroupLimit.*Partial",
        plan,
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_skew_join_splits_hot_key_with_deduplicated_lookup(spark, spread_out, how):
    facts = spark.range(0, 90_000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "md5(string(id)) AS payload"
    )
    lookup = dedup_by_key(spark.range(90_000).selectExpr("id AS k", "id AS v"), ["k"])
    aqe_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, aqe_conf | {"spark.sql.shuffle.partitions": 16}):
        assert "skew=true" in get_final_plan(
            lookup_join(facts, lookup, "k", how).agg(F.sum(F.hash("*")))
        )


def test_incremental_update_prefilters_items_before_shuffle(exports):
    tables = exports.feature_inputs()
    inputs = incremental._inputs_of_affected_persons(
        tables, tables["orders"], settled(tables["orders"].limit(20))
    )
    assert "bit_or" in get_final_plan(inputs[ITEMS.name])
