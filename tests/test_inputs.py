import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from brandloom.sources.inputs import Inputs, SchemaError
from tests.helpers import to_multiset, create_df

VIEWS_SCHEMA = "pcid string, sect_b_cd int, view_cnt int, dt string, collector string"
DECLARED_DTYPES = [
    ("pcid", "string"),
    ("sect_b_cd", "bigint"),
    ("view_cnt", "bigint"),
    ("dt", "string"),
]


def test_schema_error_lists_all_mismatches(spark, tmp_path):
    source_df = create_df(spark, "prd_id long, brd_id string", [(1, "7")])
    source_df.write.parquet(f"{tmp_path}/products.parquet")
    with pytest.raises(
        SchemaError, match="prd_id is bigint, not string; column cate1 is missing"
    ):
        Inputs.from_folder(spark, str(tmp_path)).require("products")


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_accepts_date_partitions_narrower_types_and_extra_columns(
    spark, tmp_path, file_format
):
    source_df = create_df(spark, VIEWS_SCHEMA, [("a", 5, 2, "20240301", "web")])
    path = f"{tmp_path}/daily_sect_view_cnt.{file_format}"
    source_df.write.save(path, file_format, partitionBy="dt")
    views = Inputs.from_folder(spark, str(tmp_path), file_format)["daily_sect_view_cnt"]
    assert views.dtypes == DECLARED_DTYPES
    assert views.collect() == [("a", 5, 2, "20240301")]


def test_naive_timestamps_are_read_as_utc(spark, odd_inputs, odd_dir, tmp_path):
    events = pq.read_table(f"{odd_dir}/shop_events.parquet")
    for col_name in ("event_ts", "received_at"):
        naive_timestamps = events[col_name].cast(pa.timestamp("us"))
        events = events.drop_columns(col_name).append_column(col_name, naive_timestamps)
    pq.write_table(events, tmp_path / "shop_events.parquet")
    dataframe_inputs = odd_inputs.replacing(
        shop_events=spark.read.parquet(str(tmp_path))
    )
    for inputs in (Inputs.from_folder(spark, str(tmp_path)), dataframe_inputs):
        assert to_multiset(inputs["shop_events"]) == to_multiset(
            odd_inputs["shop_events"]
        )


def test_reads_inputs_from_metastore_tables(spark):
    spark.sql("CREATE DATABASE delivered")
    source_df = create_df(spark, VIEWS_SCHEMA, [("a", 5, 2, "20240301", "web")])
    source_df.write.saveAsTable("delivered.daily_sect_view_cnt")
    views = Inputs.from_database(spark, "delivered")["daily_sect_view_cnt"]
    assert views.dtypes == DECLARED_DTYPES
    assert views.collect() == [("a", 5, 2, "20240301")]


def test_replacing_input_validates_schema_and_preserves_other_inputs(spark, odd_inputs):
    inputs = odd_inputs.replacing(
        scope_customers=create_df(spark, "userid string", [("only",)])
    )
    assert inputs["scope_customers"].collect() == [("only",)]
    assert to_multiset(inputs["products"]) == to_multiset(odd_inputs["products"])
    with pytest.raises(SchemaError, match="userid is missing"):
        odd_inputs.replacing(scope_customers=odd_inputs["products"])


def test_history_before_filters_only_daily_tables(odd_inputs):
    history = odd_inputs.history_before("2024-02-01")
    assert {row.dt for row in history["daily_prd_view_cnt"].collect()} == {
        "20230902",
        "20240131",
    }
    assert history["shop_events"].count() == odd_inputs["shop_events"].count()
