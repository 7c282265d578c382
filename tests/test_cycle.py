"""Streaming fact upsert across restarts, the table copy round trip and the
monthly cycle's counts."""

import pyarrow.parquet as pq

from benchmarq.jobs import market
from benchmarq.operators import facts
from benchmarq.sources.tables import SCHEMAS
from benchmarq.streaming.facts import read_current, start_current_facts


def test_streamed_facts_equal_batch_merge(spark, data_root, tmp_path, matches_sql):
    data_dir = f"{data_root}/odd"
    raw = pq.read_table(f"{data_dir}/mps_facts.parquet").sort_by("loaded_at")
    src = tmp_path / "loads"
    src.mkdir()
    # Loads arrive in three files, the later ones restating earlier keys.
    third = raw.num_rows // 3
    for i, part in enumerate([raw.slice(0, third), raw.slice(third, third), raw.slice(2 * third)]):
        pq.write_table(part, src / f"loads-{i}.parquet")
    target, ck = str(tmp_path / "current"), str(tmp_path / "ck")
    # First run stops after one file; the restart picks up the rest.
    q = start_current_facts(spark, str(src), "loads-*.parquet", SCHEMAS["mps_facts"], target, ck,
                            facts.MPS_VALUE_COLUMNS, max_files=1)
    q.awaitTermination()
    q = start_current_facts(spark, str(src), "loads-*.parquet", SCHEMAS["mps_facts"], target, ck,
                            facts.MPS_VALUE_COLUMNS, max_files=1)
    q.awaitTermination()
    matches_sql(read_current(spark, target, facts.MPS_VALUE_COLUMNS), market.MPS_CURRENT_FACTS_SQL, data_dir)
    # Replaying every load once more changes nothing.
    pq.write_table(raw, src / "loads-9.parquet")
    q = start_current_facts(spark, str(src), "loads-*.parquet", SCHEMAS["mps_facts"], target, ck,
                            facts.MPS_VALUE_COLUMNS)
    q.awaitTermination()
    matches_sql(read_current(spark, target, facts.MPS_VALUE_COLUMNS), market.MPS_CURRENT_FACTS_SQL, data_dir)
