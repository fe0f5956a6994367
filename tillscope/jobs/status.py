"""A status file in the output directory that records a job's inputs and whether its outputs are complete."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from tillscope.runtime.filesystem import read_document, write_document


@dataclass(frozen=True)
class JobStatus:
    """A completion marker that consumers and reruns check first, as multiple outputs can't be replaced atomically."""

    spark: SparkSession
    output_dir: str
    job: str

    @property
    def path(self) -> str:
        return f"{self.output_dir}/_{self.job}_status.json"

    def finished_run(self, inputs: Mapping[str, Any]) -> str | None:
        """Return the ID of the run that wrote the current outputs if it completed with these inputs, else None."""
        status = read_document(self.spark, self.path)
        matches = (
            status
            and status["state"] == "complete"
            and inputs.items() <= status["inputs"].items()
        )
        return status["run_id"] if matches else None

    @contextmanager
    def publishing(self, inputs: Mapping[str, Any]) -> Iterator[None]:
        """Set the state to `writing` while the block runs, and to `complete` only if it succeeds."""
        status = {"run_id": uuid.uuid4().hex, "inputs": dict(inputs)}
        write_document(self.spark, self.path, {"state": "writing", **status})
        yield
        write_document(self.spark, self.path, {"state": "complete", **status})
