"""Relations, catalog and whole-stage jobs: extraction, analysis and catalog assembly."""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetcat.functions.text import utrim
from sheetcat.operators import catalog as cat
from sheetcat.operators import contracts as ct
from sheetcat.operators import findings as fd
from sheetcat.operators import keys
from sheetcat.operators import profile as pr
from sheetcat.operators import relations as rel
from sheetcat.operators import review as rv
from sheetcat.operators import structure as st
from sheetcat.plans.structure import Grid
from sheetcat.session import materialize, new_output_dir
from sheetcat.sources.tables import load

# Composite keys curated for portfolio sheets: category plus model line.
CURATED_KEY_SETS = (("категория", "линия модели"), ("категория", "модель"))


class Extraction:
    """Navigation, value index and profiles of a grid, each stored once for the whole job and only when a job first needs it.

    The whole grid is read twice, for the shapes of its sheets and for the value index, and twice only its first rows, for
    navigation and for names."""

    def __init__(self, grid: Grid):
        self.grid = grid
        grid.shapes = materialize(grid.shapes, "shapes")
        self.navigation = materialize(grid.navigation(), "navigation")

    @cached_property
    def sliced(self) -> DataFrame:
        """The data regions, stored for jobs that need whole rows (tables, total rows, keys of several columns)."""
        return materialize(self.grid.sliced(self.navigation), "sliced")

    @cached_property
    def index(self) -> DataFrame:
        """Where every value of every column stands."""
        return materialize(pr.value_index(self.grid.sliced(self.navigation), self.grid.cells.count()), "value_index")

    @cached_property
    def values(self) -> DataFrame:
        """The distinct values of every column with their counts and first rows, read from the stored index."""
        return pr.counted_values(self.index)

    @cached_property
    def profiles(self) -> DataFrame:
        return materialize(self.grid.profiles(self.index, self.values, self.navigation), "profiles")

    @cached_property
    def _columns(self) -> DataFrame:
        """Names, null rates and types per column."""
        g = self.grid
        return materialize(rel.column_table(g.names(self.navigation), pr.column_stats(self.values, g.shapes, self.navigation),
                                            pr.infer_column_types(self.values, g.shapes), g.shapes), "columns")

    def columns(self) -> DataFrame:
        return self._columns.select("workbook", "sheet", "col_idx", "field", "base_name", "sheet_idx", "null_rate",
                                    "dominant_type", "name")

    def candidates(self) -> DataFrame:
        return rel.find_join_candidates(self.columns())

    def relationships(self) -> DataFrame:
        return rel.merge_relationships(rel.composite_edges(self.columns(), CURATED_KEY_SETS),
                                       rel.build_relationships(self.candidates()))


def _extraction(spark: SparkSession, tables_dir: str, with_hints: bool = True) -> Extraction:
    return Extraction(Grid.read(spark, tables_dir, with_hints))


def find_join_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _extraction(spark, tables_dir).candidates()


def value_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    ex = _extraction(spark, tables_dir)
    return rel.value_overlap(ex.candidates(), ex.columns(), ex.values)


def build_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rel.build_relationships(_extraction(spark, tables_dir).candidates())


def merge_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _extraction(spark, tables_dir, with_hints=False).relationships()


def _numeric(ex: Extraction, sliced: DataFrame) -> DataFrame:
    p = ex.profiles
    return rel.numeric_fields(p.select("workbook", "sheet", "col_idx", "dominant_type"),
                              p.select("workbook", "sheet", "col_idx", "sentinels"), sliced)


def _widest_sheet(sliced: DataFrame) -> tuple[str, str]:
    """The sheet with the most data cells (ties by workbook, sheet): one small aggregate row."""
    r = (sliced.where(F.col("kind").isNotNull()).groupBy("workbook", "sheet").count()
         .orderBy(F.col("count").desc(), "workbook", "sheet").first())
    return r["workbook"], r["sheet"]


def materialize_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest sheet's data region as a typed table. Only this sheet's cells are moved, so the regions are not stored."""
    ex = _extraction(spark, tables_dir)
    sliced = ex.grid.sliced(ex.navigation)
    wb, sheet = _widest_sheet(sliced)
    return rel.materialize_table(sliced, ex.profiles.select("workbook", "sheet", "col_idx", "field"),
                                 _numeric(ex, sliced), wb, sheet)


def join_related(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two sheets whose rows share most keys, joined. The keys are found in the data: they tell the rows of one sheet apart, and
    the other sheet repeats them. Without such a pair of sheets there are no rows."""
    ex = _extraction(spark, tables_dir)
    edge = (keys.discover_keys(ex.sliced, ex.columns())
            .orderBy(F.desc("shared"), "workbook", "key_sheet", "other_sheet", "join_keys").first())
    if edge is None:
        return spark.createDataFrame([], "workbook string")
    cols = ex.columns()
    names = ex.profiles.select("workbook", "sheet", "col_idx", "field")
    numeric = _numeric(ex, ex.sliced)

    def side(sheet: str):
        # The leftmost column of a name is its key.
        key_fields = {r["name"]: r["field"] for r in
                      cols.where((F.col("workbook") == edge["workbook"]) & (F.col("sheet") == sheet)
                                 & F.col("name").isin(*edge["join_keys"])).orderBy(F.desc("col_idx")).collect()}
        table = rel.materialize_table(ex.sliced, names, numeric, edge["workbook"], sheet)
        return table, [key_fields[k] for k in edge["join_keys"]]

    left, lk = side(edge["other_sheet"])
    right, rk = side(edge["key_sheet"])
    return rel.join_related(left, right, lk, rk)


def _catalog_from_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.assemble_catalog(_extraction(spark, tables_dir).profiles)


def classify_column_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.classify_column_roles(_catalog_from_grid(spark, tables_dir))


def data_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.data_dictionary(_catalog_from_grid(spark, tables_dir))


def catalog_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    ex = _extraction(spark, tables_dir)
    return cat.catalog_documents(cat.assemble_catalog(ex.profiles), ex.relationships())


def _sentinel_columns(ex: Extraction) -> DataFrame:
    return ex.profiles.where(F.col("mixed") & (F.size("sentinels") > 0))


def classify_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule-based sentinel labels from the grid alone. A marker is compared with all values of the other columns of its sheet."""
    ex = _extraction(spark, tables_dir, with_hints=False)
    p = ex.profiles
    texts = ex.values.where("kind != 'number' and text is not null").join(
        p.where(~F.col("mixed")).select("workbook", "sheet", "col_idx"), ["workbook", "sheet", "col_idx"], "left_semi")
    header_values = (p.select("workbook", "sheet", F.lower(utrim("base_name")).alias("value"))
                     .unionByName(texts.select("workbook", "sheet", F.lower(utrim("text")).alias("value"))).distinct())
    return fd.classify_findings(_sentinel_columns(ex), header_values)


def collect_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    ex = _extraction(spark, tables_dir)
    p = ex.profiles
    empty = p.where(F.col("dominant_type") == "empty")
    layouts = ex.navigation.join(
        st.detect_period_layout(ex.grid.cells, st.detect_header(ex.grid.cells), ex.grid.shapes)
        .select("workbook", "sheet", "period_labels"), ["workbook", "sheet"], "left")
    named = ex.grid.periods(ex.navigation).groupBy("workbook", "sheet").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("col_idx", "period"))), lambda x: x["period"]).alias("block_names"))
    layouts = layouts.join(named, ["workbook", "sheet"], "left").withColumn(
        "period_labels", F.coalesce(F.array_distinct("block_names"), "period_labels")).drop("block_names")
    return fd.collect_findings(_sentinel_columns(ex), empty, ex.candidates(), layouts,
                               st.flag_total_rows(ex.grid.sliced(ex.navigation)), p.select("workbook", "sheet", "col_idx", "field"))


def _routed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize(fd.route_findings(load(spark, tables_dir, "finding_log"),
                                         load(spark, tables_dir, "finding_overrides")), "routed")


def propagate_sentinel_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    ex = _extraction(spark, tables_dir)
    return fd.propagate_sentinel_findings(ex.profiles, _routed(spark, tables_dir))


def _final_findings(spark: SparkSession, tables_dir: str, ex: Extraction) -> DataFrame:
    """Findings of the latest run's winner plus propagated sentinel copies, with stored review answers applied."""
    routed = _routed(spark, tables_dir)
    winners = fd.latest_winners(fd.pick_winner(routed))
    chosen = fd.winning_findings(routed, winners).withColumn("auto_expanded", F.lit(False))
    copies = fd.propagate_sentinel_findings(ex.profiles, chosen)
    allf = chosen.unionByName(copies, allowMissingColumns=True)
    return rv.apply_review_decisions(allf, load(spark, tables_dir, "review_answers"), keep_all=True)


def assemble_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    ex = _extraction(spark, tables_dir)
    return cat.assemble_catalog(ex.profiles, _final_findings(spark, tables_dir, ex))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    ex = _extraction(spark, tables_dir)
    routed = _routed(spark, tables_dir)
    winners = fd.latest_winners(fd.pick_winner(routed))
    return cat.run_summary(ex.navigation, ex.profiles, ex.grid.hints, fd.winning_findings(routed, winners), winners)


def validate_extraction(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Extract every sheet's structure, list what breaks the extraction contract, and write both side by side."""
    out = out_dir or new_output_dir(spark, "validate_extraction")
    ex = _extraction(spark, tables_dir)
    found = {"navigation": ex.navigation, "types": pr.infer_column_types(ex.values, ex.grid.shapes),
             "stats": pr.column_stats(ex.values, ex.grid.shapes, ex.navigation)}
    for name, df in found.items():
        df.write.parquet(os.path.join(out, name))
    ct.validate_extraction(*[spark.read.parquet(os.path.join(out, n)) for n in found]).write.parquet(os.path.join(out, "violations"))
    return spark.read.parquet(os.path.join(out, "violations"))


def structure_extraction(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole extraction job. Writes navigation, profiles, anomaly rows, join candidates and hint
    violations under one folder and returns a per-sheet summary."""
    out = out_dir or new_output_dir(spark, "structure_extraction")
    ex = _extraction(spark, tables_dir)
    totals = st.flag_total_rows(ex.sliced)
    seps = st.flag_separator_rows(ex.sliced, totals, ex.grid.shapes)
    outputs = {"navigation": ex.navigation, "profiles": ex.profiles, "total_rows": totals,
               "separator_rows": seps, "join_candidates": ex.candidates(),
               "hint_violations": ct.validate_nav_hints(ex.grid.hints)}
    for name, df in outputs.items():
        df.write.mode("overwrite").parquet(os.path.join(out, name))
    r = {n: spark.read.parquet(os.path.join(out, n)) for n in outputs}
    prof = (r["profiles"].groupBy("workbook", "sheet")
            .agg(F.count("*").alias("columns"), F.count_if("mixed").alias("mixed_columns"),
                 F.count_if(F.size("sentinels") > 0).alias("sentinel_columns")))
    tot = r["total_rows"].groupBy("workbook", "sheet").agg(F.count("*").alias("total_rows"))
    sep = r["separator_rows"].groupBy("workbook", "sheet").agg(F.count("*").alias("separator_rows"))
    summary = r["navigation"].join(prof, ["workbook", "sheet"], "left")
    for t in (tot, sep):
        summary = summary.join(t, ["workbook", "sheet"], "left")
    return summary.fillna(0, ["columns", "mixed_columns", "sentinel_columns", "total_rows", "separator_rows"])


def findings_analysis(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole analysis job: parse stored replies (quarantining bad ones), route the finding log,
    choose each run's winning provider, propagate sentinel verdicts, and write the result."""
    out = out_dir or new_output_dir(spark, "findings_analysis")
    parsed, quarantine = fd.parse_model_responses(load(spark, tables_dir, "model_responses"))
    quarantine.write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    parsed.write.mode("overwrite").parquet(os.path.join(out, "parsed"))
    ex = _extraction(spark, tables_dir)
    routed = _routed(spark, tables_dir)
    winners = fd.pick_winner(routed)
    winners.write.mode("overwrite").parquet(os.path.join(out, "winners"))
    chosen = fd.winning_findings(routed, winners).withColumn("auto_expanded", F.lit(False))
    final = chosen.unionByName(fd.propagate_sentinel_findings(ex.profiles, chosen), allowMissingColumns=True)
    final.write.mode("overwrite").parquet(os.path.join(out, "findings"))
    return spark.read.parquet(os.path.join(out, "findings"))


def catalog_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Assemble the catalog from profiles and final findings (review answers applied), with
    relationships, report roles, a data dictionary and search documents, all written; returns the
    catalog."""
    out = out_dir or new_output_dir(spark, "catalog_build")
    ex = _extraction(spark, tables_dir)
    catalog = materialize(cat.assemble_catalog(ex.profiles, _final_findings(spark, tables_dir, ex)), "catalog")
    rels = ex.relationships()
    outputs = {"catalog": catalog, "relationships": rels, "roles": cat.classify_column_roles(catalog),
               "dictionary": cat.data_dictionary(catalog), "documents": cat.catalog_documents(catalog, rels)}
    for name, df in outputs.items():
        df.write.mode("overwrite").parquet(os.path.join(out, name))
    return spark.read.parquet(os.path.join(out, "catalog"))
