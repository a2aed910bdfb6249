import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from airshed import Warehouse
from airshed.runtime.session import configure
from tests.awkward import write_export
from tests.support import LARGE_INPUT_CONF, get_operator_columns, session_settings

JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        # Tests run many tiny jobs, so tune for fast JIT compilation, small buffers and few files.
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.hadoop.fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return configure(session)


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample exports sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_export(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Path:
    return write_export(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample", "awkward"])
def any_export(
    request: pytest.FixtureRequest, sample_data: Path, awkward_export: Path
) -> Path:
    return sample_data / "sf0.01" if request.param == "sample" else awkward_export


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture
def shuffles(as_if_large: None, monkeypatch: pytest.MonkeyPatch) -> list[set[str]]:
    """Record the columns of each shuffle in the query plans of the test's Parquet writes."""
    shuffle_columns = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer: DataFrameWriter, *args, **kwargs) -> None:
        shuffle_columns.extend(get_operator_columns(writer._df, "Exchange"))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    # Disable the repartition before parsing, which only applies to small inputs.
    monkeypatch.setattr("airshed.runtime.sizing._BYTES_TO_OCCUPY_A_CORE", 0)
    return shuffle_columns
