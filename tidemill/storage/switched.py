"""An output that is replaced atomically and stays readable during the write."""

from collections.abc import Callable

from pyspark.sql import SparkSession

from tidemill.storage.filesystem import Folder


class RotatingOutput:
    """Rotating `<path>/copy-<n>` directories, with a numbered commit record for each switch.

    A new version overwrites the oldest copy and is committed only afterwards, so neither concurrent
    reads nor failures expose a partial version. Each version survives the next `n_copies` - 1
    replacements.
    """

    def __init__(self, spark: SparkSession, path: str, n_copies: int = 2):
        self._copies = [
            Folder(spark, f"{path}/copy-{index}") for index in range(n_copies)
        ]
        self._switches = Folder(spark, f"{path}/_switches")

    def current(self) -> str:
        """Return the latest committed directory, which is empty before the first commit."""
        copy = self._copies[self._switches.last_numbered_record() % len(self._copies)]
        copy.create()
        return copy.path

    def others(self) -> list[str]:
        """Return the directories of previous or uncommitted versions."""
        return [copy.path for copy in self._copies if copy.path != self.current()]

    def replace(self, write_fn: Callable[[str], None]) -> None:
        """Call `write_fn` to overwrite the next directory, then switch readers to it."""
        version = self._switches.last_numbered_record() + 1
        index = version % len(self._copies)
        write_fn(self._copies[index].path)
        self._switches.write_record(f"{version}.json", {"folder": f"copy-{index}"})
