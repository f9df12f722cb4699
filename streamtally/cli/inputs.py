"""Job input sources that can be configured from the command line."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from streamtally.sinks.versioned_table import VersionedTable
from streamtally.sources.files import stream_parquet_directory
from streamtally.sources.histograms import read_histogram_files
from streamtally.sources.lines import read_text_files, stream_socket
from streamtally.sources.literals import create_literal_stream
from streamtally.sources.shop_csv import read_csv_files, stream_csv_files


@dataclass(frozen=True)
class ParquetInput:
    """Parquet files with an explicit schema."""

    schema: str

    def add_arguments(self, parser: ArgumentParser) -> None:
        """Add the command-line options that specify the input location."""
        parser.add_argument("--input", required=True, help=self._folder_help)

    def read(self, spark: SparkSession, arguments: Namespace) -> DataFrame:
        """Read the input as a batch DataFrame."""
        versioned_table = VersionedTable(spark, arguments.input, self.schema)
        if versioned_table.next_version() > 0:
            return versioned_table.read()
        reader = spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(arguments.input)

    def stream(self, spark: SparkSession, arguments: Namespace) -> DataFrame:
        """Read the input as a streaming DataFrame."""
        return stream_parquet_directory(
            spark, arguments.input, self.schema, arguments.files_per_batch
        )

    @property
    def _folder_help(self) -> str:
        return f"a folder of Parquet files with {self.schema}"


class CsvInput(ParquetInput):
    """CSV event files, or their raw lines recorded in Parquet."""

    def add_arguments(self, parser: ArgumentParser) -> None:
        source_group = parser.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--input", dest="csv", help="a folder of headerless CSV files"
        )
        source_group.add_argument("--recorded", dest="input", help=self._folder_help)

    def read(self, spark: SparkSession, arguments: Namespace) -> DataFrame:
        if arguments.csv is None:
            return super().read(spark, arguments)
        return read_csv_files(spark, arguments.csv)

    def stream(self, spark: SparkSession, arguments: Namespace) -> DataFrame:
        if arguments.csv is None:
            return super().stream(spark, arguments)
        return stream_csv_files(spark, arguments.csv, arguments.files_per_batch)


class TextInput(ParquetInput):
    """A corpus stored as Parquet or as plain text files."""

    def add_arguments(self, parser: ArgumentParser) -> None:
        source_group = parser.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--input", help=self._folder_help)
        source_group.add_argument("--text", help="a folder of plain text files")

    def read(self, spark: SparkSession, arguments: Namespace) -> DataFrame:
        if arguments.text is None:
            return super().read(spark, arguments)
        return read_text_files(spark, arguments.text)


class LiveLinesInput(ParquetInput):
    """Text lines recorded in Parquet or streamed from a socket."""

    def add_arguments(self, parser: ArgumentParser) -> None:
        source_group = parser.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--input", help=self._folder_help)
        source_group.add_argument(
            "--socket", type=address, metavar="HOST:PORT", help="a line server"
        )

    def stream(self, spark: SparkSession, arguments: Namespace) -> DataFrame:
        if arguments.socket is None:
            return super().stream(spark, arguments)
        return stream_socket(spark, *arguments.socket)


class PairsInput(ParquetInput):
    """Key-value pairs stored in Parquet or passed on the command line."""

    def add_arguments(self, parser: ArgumentParser) -> None:
        source_group = parser.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--input", help=self._folder_help)
        source_group.add_argument(
            "--pairs", type=pair, nargs="+", metavar="KEY,VALUE", help="the pairs"
        )

    def stream(self, spark: SparkSession, arguments: Namespace) -> DataFrame:
        if arguments.pairs is None:
            return super().stream(spark, arguments)
        return create_literal_stream(
            spark, arguments.pairs, self.schema, arguments.checkpoint
        )


class HistogramInput:
    """Word histograms in JSON files."""

    def add_arguments(self, parser: ArgumentParser) -> None:
        """Add the command-line option that specifies the input location."""
        parser.add_argument(
            "--input", required=True, help="a folder of JSON word histograms"
        )

    def read(self, spark: SparkSession, arguments: Namespace) -> DataFrame:
        """Read the input as a batch DataFrame."""
        return read_histogram_files(spark, arguments.input)


def address(text: str) -> tuple[str, int]:
    """Parse `host:port`."""
    host, _, port = text.rpartition(":")
    if not host or not 0 < int(port) < 65536:
        raise ArgumentTypeError(f"{text!r} is not a host and a port")
    return host, int(port)


def pair(text: str) -> tuple[int, int]:
    """Parse `key,value`."""
    key, value = text.split(",")
    return int(key), int(value)
