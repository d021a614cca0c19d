"""Test the file layout used to replay a stored log as a stream."""

from punctual.sources.tables import InputTables
from punctual.sources.workspace import Workspace
from punctual.streaming.deliveries import REPLAY_BATCHES, Deliveries


def test_each_replay_batch_has_one_file_per_input_partition(spark, odd_dir, tmp_path):
    InputTables(spark, odd_dir).visit_log.repartition(4).write.parquet(
        str(tmp_path / "stop_visits.parquet")
    )
    tables = InputTables(spark, str(tmp_path))
    deliveries = Deliveries(tables, Workspace(spark, tmp_path / "out"))
    deliveries.take_new()
    assert (
        len(deliveries.read(0).inputFiles())
        == REPLAY_BATCHES * tables.visits.rdd.getNumPartitions()
    )
    assert deliveries.read(0).count() == tables.visits.count()
