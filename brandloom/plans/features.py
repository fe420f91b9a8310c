"""Jobs that fully recompute the feature layout and the customer and brand features."""

from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame

from brandloom.operators import features
from brandloom.operators.feature_history import feature_versions, point_in_time_features
from brandloom.operators.layout import FeatureLayout
from brandloom.operators.pairs import FeatureSet
from brandloom.session import run_in_parallel
from brandloom.sources import outputs
from brandloom.sources.inputs import Inputs
from brandloom.sources.ledgers import LedgerSpec
from brandloom.sources.scratch import materialize, staged
from brandloom.sources.tables import Run, TableSpec, Warehouse

CUSTOMER_FEATURE_INPUTS = ("daily_sect_view_cnt", "scope_customers")
BRAND_FEATURE_INPUTS = ("daily_prd_view_cnt", "products")
FEATURE_INPUTS = CUSTOMER_FEATURE_INPUTS + BRAND_FEATURE_INPUTS


@dataclass(frozen=True)
class RunningTables:
    """Names of the incrementally updated customer and brand feature tables."""

    customer_table: str = outputs.INCREMENTAL_CUSTOMER_FEATURES.name
    brand_table: str = outputs.INCREMENTAL_BRAND_FEATURES.name

    @property
    def customers(self) -> LedgerSpec:
        return replace(outputs.INCREMENTAL_CUSTOMER_FEATURES, name=self.customer_table)

    @property
    def brands(self) -> LedgerSpec:
        return replace(outputs.INCREMENTAL_BRAND_FEATURES, name=self.brand_table)


def current_layout(inputs: Inputs) -> FeatureLayout:
    """Build the feature layout from all categories with page views to date."""
    return FeatureLayout.of(inputs["daily_sect_view_cnt"])


def served_customer_shares(inputs: Inputs) -> DataFrame:
    """Compute view counts and shares per in-scope customer and category over the full history."""
    views, scope = inputs.require(*CUSTOMER_FEATURE_INPUTS)
    return features.customer_shares(features.category_totals(views), scope)


def brand_visitors(inputs: Inputs) -> DataFrame:
    """Count distinct visitors per brand and category over the full history."""
    return features.count_visitors(
        features.brand_visits(*inputs.require(*BRAND_FEATURE_INPUTS))
    )


def _customer_features(inputs: Inputs, layout: FeatureLayout) -> DataFrame:
    views, scope = inputs.require(*CUSTOMER_FEATURE_INPUTS)
    return features.customer_features(features.category_totals(views), scope, layout)


def _brand_features(inputs: Inputs, layout: FeatureLayout) -> DataFrame:
    return features.brand_features(brand_visitors(inputs), layout)


def current_features(inputs: Inputs) -> FeatureSet:
    """Compute the layout and features for this Spark application without publishing them."""
    inputs.require(*FEATURE_INPUTS)
    layout = current_layout(inputs)
    customers, brands = run_in_parallel(
        inputs.spark,
        lambda: materialize(_customer_features(inputs, layout)),
        lambda: materialize(_brand_features(inputs, layout)),
    )
    return FeatureSet(layout, customers, brands)


def publish_layout(
    warehouse: Warehouse,
    layout: FeatureLayout,
    incremental_snapshot: dict | None = None,
) -> DataFrame:
    """Overwrite feature_offsets and category_numbering, and return category_numbering.

    `incremental_snapshot` identifies the incremental feature tables and versions to use with
    this layout instead of the published feature tables.
    """
    table = warehouse[outputs.CATEGORY_NUMBERING]
    numbering = layout.numbering.hint("rebalance")
    stored_df, _ = run_in_parallel(
        warehouse.spark,
        lambda: table.overwrite(
            numbering, categories=layout.categories, running=incremental_snapshot
        ),
        lambda: warehouse[outputs.FEATURE_OFFSETS].write(layout.offsets()),
    )
    return stored_df


def serve_incremental_features(
    warehouse: Warehouse, layout: FeatureLayout, tables: RunningTables
) -> None:
    """Pin `stored_features` to the current versions of the incremental feature tables."""
    versions = [warehouse[spec].version for spec in (tables.customers, tables.brands)]
    publish_layout(warehouse, layout, {"tables": asdict(tables), "versions": versions})


def adopt_incremental_features(run: Run) -> DataFrame:
    """Pin a run to its warehouse's served incremental features; return the category numbering."""
    snapshot = run.warehouse[outputs.CATEGORY_NUMBERING].read_report()["running"]
    if snapshot is None:
        raise ValueError(f"{run.warehouse.root} serves no running features")
    layout = load_layout(run.warehouse)
    return publish_layout(
        run, replace(layout, numbering=materialize(layout.numbering)), snapshot
    )


def publish_customer_features(
    inputs: Inputs, warehouse: Warehouse, layout: FeatureLayout
) -> DataFrame:
    """Overwrite and return pcid_features."""
    table = warehouse[outputs.CUSTOMER_FEATURES]
    return table.overwrite(_customer_features(inputs, layout), layout=layout.digest)


def publish_brand_features(
    inputs: Inputs, warehouse: Warehouse, layout: FeatureLayout
) -> DataFrame:
    """Overwrite and return brand_features. The table's report records how many (brand, category)
    pairs were dropped because the category is missing from the layout.
    """
    table = warehouse[outputs.BRAND_FEATURES]
    with staged(brand_visitors(inputs)) as visitors:
        dropped_count = visitors.join(layout.numbering, "cate1", "left_anti").count()
        df = features.brand_features(visitors, layout)
        return table.overwrite(
            df, layout=layout.digest, pairs_in_unknown_categories=dropped_count
        )


def publish_features(inputs: Inputs, warehouse: Warehouse) -> FeatureSet:
    """Publish the layout and both feature tables, and return them."""
    inputs.require(*FEATURE_INPUTS)
    layout = current_layout(inputs)
    brands, customers, _ = run_in_parallel(
        inputs.spark,
        lambda: publish_brand_features(inputs, warehouse, layout),
        lambda: publish_customer_features(inputs, warehouse, layout),
        lambda: publish_layout(warehouse, layout),
    )
    return FeatureSet(layout, customers, brands)


def load_layout(warehouse: Warehouse) -> FeatureLayout:
    """Load the layout that `publish_layout` wrote to this warehouse."""
    table = warehouse[outputs.CATEGORY_NUMBERING]
    return FeatureLayout(table.read(), table.read_report()["categories"])


def stored_features(warehouse: Warehouse) -> FeatureSet:
    """Load the published or incremental features associated with the stored layout.

    Raises ValueError if an interrupted publish left a table with mismatched category codes.
    """
    layout = load_layout(warehouse)
    snapshot = warehouse[outputs.CATEGORY_NUMBERING].read_report()["running"]
    if snapshot is None:
        tables = [
            warehouse[outputs.CUSTOMER_FEATURES],
            warehouse[outputs.BRAND_FEATURES],
        ]
        loaded = [(table.read(), table.read_report()) for table in tables]
    else:
        base_warehouse = (
            warehouse.warehouse if isinstance(warehouse, Run) else warehouse
        )
        specs = RunningTables(**snapshot["tables"])
        tables = [base_warehouse[specs.customers], base_warehouse[specs.brands]]
        pinned = zip(tables, snapshot["versions"])
        loaded = [
            (table.read(version=version), table.notes(version))
            for table, version in pinned
        ]
    for table, (_, metadata) in zip(tables, loaded):
        if metadata["layout"] != layout.digest:
            raise ValueError(
                f"{table.folder} doesn't fit the stored layout; publish it again"
            )
    return FeatureSet(layout, *(df for df, _ in loaded))


def backfill_feature_history(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Overwrite and return feature_versions, recording the ordered category codes in its report."""
    category_views, scope, product_views, products = inputs.require(*FEATURE_INPUTS)
    layout = current_layout(inputs)
    visits = features.brand_visits(product_views, products, "dt")
    versions = feature_versions(
        category_views, scope, visits, layout, visits_like=product_views
    )
    return warehouse[outputs.FEATURE_VERSIONS].overwrite(versions, codes=layout.codes())


def features_as_of(warehouse: Warehouse, pairs: DataFrame) -> FeatureSet:
    """Look up stored point-in-time features for `pairs` (pcid, brand, dt), as known before `dt`.

    Raises ValueError if the feature versions' category codes don't match the stored layout.
    """
    layout = load_layout(warehouse)
    table = warehouse[outputs.FEATURE_VERSIONS]
    versions = table.read()
    if table.read_report()["codes"] != list(layout.codes()):
        raise ValueError(
            f"{table.folder} doesn't fit the stored layout; backfill it again"
        )

    def lookup_features(kind: str, id_col: str, output_col: str) -> DataFrame:
        keys = pairs.selectExpr(f"{id_col} AS id", "dt")
        history = versions.filter(f"kind = '{kind}'")
        return materialize(
            point_in_time_features(keys, history).withColumnRenamed("id", output_col)
        )

    customers, brands = run_in_parallel(
        warehouse.spark,
        lambda: lookup_features("customer", "pcid", "pcid"),
        lambda: lookup_features("brand", "brand", "brd_id"),
    )
    return FeatureSet(layout, customers, brands, versioned_by=("dt",))


def publish_share_matrix(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Replace customer_category_matrix, which has pcid, total and one share column per
    category, named by its code. Return it with the shares as one array.
    """
    inputs.require(*CUSTOMER_FEATURE_INPUTS)
    codes = current_layout(inputs).codes()
    wide_df = features.share_matrix(served_customer_shares(inputs), codes)
    stored_df = warehouse[
        TableSpec.like("customer_category_matrix", wide_df)
    ].overwrite(wide_df)
    shares = f"CAST(array({', '.join(f'`{code}`' for code in codes)}) AS ARRAY<DOUBLE>) AS shares"
    return stored_df.selectExpr("pcid", "total", shares)
