"""Jobs that index each row of a stream as a searchable document."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws

from tidemill.sinks.display import Display, FileDisplay
from tidemill.sinks.index import FolderIndex, to_json_text
from tidemill.sinks.tables import RowSink
from tidemill.storage import Location
from tidemill.streaming.batched import Batches
from tidemill.streaming.screening import QuarantineJob


class IndexJob(QuarantineJob):
    """Indexes a document for each valid row, and displays the first documents of each batch."""

    row_by_row = True
    #: Schema of the document fields stored in a `FolderIndex`, excluding the document ID.
    index_schema: str
    #: Key columns that uniquely identify a row in its source.
    identity: Sequence[str]

    def __init__(
        self,
        folder: Location,
        index: RowSink | None = None,
        display: Display | None = None,
    ) -> None:
        super().__init__(folder)
        self.index = index or FolderIndex(folder / "index", self.index_schema)
        self.display = display or FileDisplay(folder / "shown")

    @abstractmethod
    def document(self) -> Column:
        """Return the document for a valid row, as a struct or JSON string column."""

    def use(self, valid_batches: Batches) -> None:
        df = valid_batches.rows
        epoch = valid_batches.epoch
        document = self.document()
        documents_df = df.withColumns(
            {"doc_id": concat_ws(":", *self.identity), "doc": document}
        )
        document_json = to_json_text(df, document)
        sort_columns = ["received_at", *self.identity]
        self.together(
            lambda: self.index.write(documents_df, epoch),
            lambda: self.display.show(df, epoch, document_json, sort_columns),
        )

    def result(self) -> DataFrame:
        return self.index.read()
