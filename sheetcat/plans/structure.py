"""Sheet structure and profiling jobs: each reads the grid tables from a folder and returns a result.

The grid, its merged ranges and the stored navigation hints are read once per job; per-sheet tables
(shape, navigation) are small and shared by every operator of the job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetcat.operators import keys
from sheetcat.operators import portfolio as pf
from sheetcat.operators import profile as pr
from sheetcat.operators import relations as rel
from sheetcat.operators import structure as st
from sheetcat.session import materialize, new_output_dir
from sheetcat.sources import workbooks as wb
from sheetcat.sources.tables import load


@dataclass
class Grid:
    """The inputs of structure extraction and the per-sheet tables derived from them."""
    cells: DataFrame
    merges: DataFrame
    hints: DataFrame
    shapes: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, tables_dir: str, with_hints: bool = True) -> "Grid":
        """The grid of a folder. Without hints, navigation relies on detection alone (no merged
        ranges, no stored hints)."""
        cells = load(spark, tables_dir, "grid_cells")
        merges = load(spark, tables_dir, "sheet_merges")
        hints = load(spark, tables_dir, "nav_hints")
        if not with_hints:
            merges, hints = merges.limit(0), hints.limit(0)
        return cls(cells, merges, hints, st.sheet_shapes(cells))

    def profiles(self, index: DataFrame, values: DataFrame, navigation: DataFrame) -> DataFrame:
        """Every column profile of every sheet, in one table, from the stored value index and its counted values."""
        from sheetcat.operators.catalog import profile_table

        types = pr.infer_column_types(values, self.shapes)
        return profile_table(self.names(navigation), self.shapes, pr.column_stats(values, self.shapes, navigation), types,
                             pr.detect_sentinels(values, types), pr.categorical_domains(values, self.shapes),
                             pr.sample_values(pr.first_cells(index), self.shapes))

    def navigation(self) -> DataFrame:
        """Navigation per sheet. The header window (first rows of every sheet) is stored once, so
        header and layout detection read that small table instead of scanning the grid again."""
        window = materialize(st.header_window(self.cells), "header_window")
        return st.navigate(self.cells, self.merges, self.hints, self.shapes, window)

    def sliced(self, navigation: DataFrame | None = None) -> DataFrame:
        nav = navigation if navigation is not None else self.navigation()
        return st.slice_data_region(self.cells, nav, self.shapes)

    def periods(self, navigation: DataFrame) -> DataFrame:
        return st.map_period_blocks(self.hints, navigation, self.shapes)

    def names(self, navigation: DataFrame) -> DataFrame:
        """Field names, read from the header rows. No row below the last header of all sheets is scanned."""
        last = navigation.agg(F.max("header_row")).first()[0]
        early = self.cells.where(F.col("row_idx") <= F.lit(last if last is not None else -1))
        return st.name_columns(early, navigation, self.periods(navigation), self.shapes)


def parse_numeric_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.parse_numeric_cells(load(spark, tables_dir, "grid_cells"))


def detect_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.detect_header(load(spark, tables_dir, "grid_cells"))


def extend_merged_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    cells = load(spark, tables_dir, "grid_cells")
    return st.extend_merged_header(st.detect_header(cells), load(spark, tables_dir, "sheet_merges"))


def latest_nav_hints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.latest_nav_hints(load(spark, tables_dir, "nav_hints"))


def detect_period_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    cells = load(spark, tables_dir, "grid_cells")
    return st.detect_period_layout(cells, st.detect_header(cells))


def resolve_navigation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Grid.read(spark, tables_dir).navigation()


def slice_data_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Grid.read(spark, tables_dir).sliced()


def map_period_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = Grid.read(spark, tables_dir)
    return g.periods(g.navigation())


def name_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = Grid.read(spark, tables_dir)
    return g.names(materialize(g.navigation()))


def header_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.header_agreement(load(spark, tables_dir, "grid_cells"))


def unpivot_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long rows, one per item and period, from all sheets that repeat metrics sideways."""
    g, nav = _stored_sheets(spark, tables_dir)
    sliced = g.sliced(nav)
    return st.unpivot_periods(sliced, materialize(g.names(nav), "names"), st.flag_total_rows(sliced))


def workbook_portfolio(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every item and quarter of every sideways sheet with its share and classes; the table is written."""
    out = out_dir or new_output_dir(spark, "workbook_portfolio")
    pf.sheet_portfolios(materialize(unpivot_periods(spark, tables_dir), "long_rows"), materialize).write.parquet(out)
    return spark.read.parquet(out)


def _uploaded(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> tuple[Grid, DataFrame, DataFrame]:
    """The grid of all sheets of all uploaded files, their navigation and their data regions. Unreadable files are
    written to ``quarantine``, if given."""
    decoded = wb.decode_blobs(load(spark, tables_dir, "workbook_packs").withColumnRenamed("pack_id", "blob_id"))
    if quarantine:
        wb.quarantine_of(decoded).withColumnRenamed("blob_id", "pack_id").write.parquet(quarantine)
    cells = materialize(wb.as_grid(decoded), "uploaded_grid")
    merges = wb.merges_of(decoded).withColumn("workbook", F.col("blob_id").cast("string"))
    g = Grid(cells, merges, spark.createDataFrame([], st.HINT_SCHEMA), materialize(st.sheet_shapes(cells), "shapes"))
    nav = materialize(g.navigation(), "navigation")
    return g, nav, materialize(g.sliced(nav), "sliced")


def _uploaded_columns(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The data regions of all uploaded sheets, and one row per column with its name."""
    g, nav, sliced = _uploaded(spark, tables_dir)
    columns = g.names(nav).join(g.shapes.select("workbook", "sheet", "sheet_idx"), ["workbook", "sheet"])
    return sliced, materialize(columns.withColumn("name", rel.normalized_name(F.col("field"))), "columns")


def discover_join_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys by which sheets of an uploaded file can be joined, single or of several columns."""
    found = keys.discover_keys(*_uploaded_columns(spark, tables_dir))
    return found.select(F.col("workbook").cast("long").alias("pack_id"), *found.columns[1:])


def compare_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures that two sheets of an uploaded file state differently for the same item."""
    sliced, columns = _uploaded_columns(spark, tables_dir)
    found = keys.differing_figures(sliced, columns, materialize(keys.discover_keys(sliced, columns), "join_keys"))
    return found.select(F.col("workbook").cast("long").alias("pack_id"), *found.columns[1:])


def profile_uploads(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Column profiles of every sheet of every uploaded file, with the sheets that share a key column.

    Profiles and unreadable files (with a reason) are written side by side."""
    out = out_dir or new_output_dir(spark, "profile_uploads")
    g, nav, sliced = _uploaded(spark, tables_dir, f"{out}/quarantine")
    types = materialize(pr.infer_column_types(sliced, g.shapes), "types")
    stats = pr.column_stats(sliced, g.shapes, nav)
    columns = materialize(rel.column_table(g.names(nav), stats, types, g.shapes), "columns")
    shared = rel.find_join_candidates(columns).select("workbook", "name", "sheets")
    key = ["workbook", "sheet", "col_idx"]
    (columns.join(types.select(*key, "mixed"), key).join(stats.select(*key, "unique_count"), key)
     .join(pr.detect_sentinels(sliced, types), key).join(shared, ["workbook", "name"], "left")
     .select(F.col("workbook").cast("long").alias("pack_id"), "sheet", "sheet_idx", "col_idx", "field", "dominant_type",
             "mixed", "null_rate", "unique_count", "sentinels",
             F.coalesce(F.array_remove("sheets", F.col("sheet")), F.array().cast("array<string>")).alias("join_sheets"))
     .write.parquet(f"{out}/profiles"))
    return spark.read.parquet(f"{out}/profiles")


def flag_total_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.flag_total_rows(Grid.read(spark, tables_dir).sliced())


def flag_separator_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = Grid.read(spark, tables_dir)
    sliced = materialize(g.sliced())
    return st.flag_separator_rows(sliced, st.flag_total_rows(sliced), g.shapes)


def drop_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.drop_empty(Grid.read(spark, tables_dir).sliced())


def preview_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = Grid.read(spark, tables_dir)
    return st.preview_sheets(g.cells, g.shapes)


def _stored_sheets(spark: SparkSession, tables_dir: str) -> tuple[Grid, DataFrame]:
    """The grid with its per-sheet tables (shape, navigation) stored once. They are one row per
    sheet, so writing them is cheap, and every later branch of the job reads them instead of
    re-deriving them from the cells."""
    g = Grid.read(spark, tables_dir)
    g.shapes = materialize(g.shapes, "shapes")
    return g, materialize(g.navigation(), "navigation")


def column_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    g, nav = _stored_sheets(spark, tables_dir)
    return pr.column_stats(g.sliced(nav), g.shapes, nav)


def infer_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = Grid.read(spark, tables_dir)
    return pr.infer_column_types(g.sliced(), g.shapes)


def detect_sentinels(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = Grid.read(spark, tables_dir)
    sliced = materialize(g.sliced())
    return pr.detect_sentinels(sliced, pr.infer_column_types(sliced, g.shapes))


def categorical_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = Grid.read(spark, tables_dir)
    return pr.categorical_domains(g.sliced(), g.shapes)


def sample_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = Grid.read(spark, tables_dir)
    return pr.sample_values(g.sliced(), g.shapes)


def approx_column_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.approx_column_cardinality(load(spark, tables_dir, "grid_cells"))


def rename_trailing_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = Grid.read(spark, tables_dir)
    nav = materialize(g.navigation())
    sliced = g.sliced(nav)
    return st.rename_trailing_periods(g.names(nav), pr.categorical_domains(sliced, g.shapes, keep=pr.MAX_CATEGORIES), nav, g.hints)


def table_to_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    sku = load(spark, tables_dir, "sku_periods").distinct()
    return pr.table_to_cells(sku, "sku_periods", "rec_id")
