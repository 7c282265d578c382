"""Reading the market's input tables.

Each input table is one Parquet dataset named after the table inside a data
folder. Parquet carries its schema, so reads prune columns and push filters down
to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "standard_catalog",
    "threshold_changes",
    "trading_parties",
    "party_spids",
    "mps_facts",
    "ops_facts",
    "api_measures",
    "rectification_plans",
    "review_actions",
    "vacancy_snapshots",
    "meter_read_snapshots",
    "submission_lines",
)


# Declared schemas of the input tables. Reading with a declared schema skips
# footer inference and fails loudly when a file's types drift.
SCHEMAS = {
    "standard_catalog": "standard string, family string, standard_group string, iprp_eligible boolean, "
                        "context string, details string",
    "threshold_changes": "standard string, measure string, period string, threshold double",
    "trading_parties": "party_id string, party_name string, short_name string, tp_type string, sub_type string",
    "party_spids": "party_id string, total_spid bigint",
    "mps_facts": "period date, party_id string, standard string, task_volume bigint, on_time_tasks bigint, "
                 "charges decimal(18,2), loaded_at timestamp",
    "ops_facts": "period date, party_id string, standard string, tasks_completed_within_period bigint, "
                 "tasks_completed_within_time bigint, tasks_outstanding_end_period bigint, "
                 "tasks_outstanding_within_time bigint, loaded_at timestamp",
    "api_measures": "period date, party_id string, standard string, measure string, performance double, "
                    "task_volume bigint, on_time_tasks bigint, threshold double, market_mean double, "
                    "task_share double, below_peer boolean, iprp_eligible boolean, standard_group string",
    "rectification_plans": "party_id string, standard string, measure string, period string, planned_perf double, "
                           "rectification_type string, batch int",
    "review_actions": "party_id string, standard string, measure string, period string, action string, "
                      "rationale string, commentary string, template_sent string, response_received string",
    "vacancy_snapshots": "period date, retailer_id string, wholesaler_id string, premises bigint, "
                         "vacant_premises bigint",
    "meter_read_snapshots": "period date, retailer_id string, wholesaler_id string, total_meters bigint, "
                            "meters_unread_in_12mo bigint, meters_unread_since_mo bigint",
    "submission_lines": "file_path string, file_created_at timestamp, line_no int, line string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor for the input tables of one data folder.

    ``Tables(spark, path).mps_facts`` reads ``mps_facts`` on first use and hands
    back the same DataFrame afterwards, so a job that needs a table in several
    places scans it through one plan node.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]
