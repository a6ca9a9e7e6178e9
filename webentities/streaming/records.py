"""Jobs on a stream of archive records.

A second delivery or a missing partner may come at any time, so these jobs set no watermark and
keep a small row per record.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, get, regexp_extract, when
from pyspark.sql.streaming import DataStreamWriter

from webentities.functions import http
from webentities.operators.balance import join_lookup
from webentities.operators.pages import responses
from webentities.operators.reading import ReadOptions
from webentities.sources.workspace import materialise
from webentities.streaming.job import StreamJob, TableJob


class ArticleTexts(StreamJob):
    """Appends each page's main text to a table, and each dropped record to a quarantine.

    The two are partitions of one table, so records are parsed once and both commit together.
    Pages are reduced to their text before the shuffle that drops second deliveries.
    """

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "articles": self.appender(self._outcomes(), "articles").partitionBy(
                "outcome"
            )
        }

    def result(self) -> DataFrame:
        return self._stored("text").select(
            "record_id", col("target_uri").alias("url"), "host", "text"
        )

    def quarantine(self) -> DataFrame:
        """The records that should have been pages, with their bodies and the ``reason``."""
        return self._stored("quarantine").select(*self.stream.columns, "reason")

    def _outcomes(self) -> DataFrame:
        kept = col("reject_reason").isNull()
        bulky = ("headers", "body")
        outcomes = (
            ReadOptions()
            .with_text(responses.classify_records(self.stream))
            .select(
                *(name for name in self.stream.columns if name not in bulky),
                *(when(~kept, col(name)).alias(name) for name in bulky),
                col("reject_reason").alias("reason"),
                "host",
                "text",
                when(kept, "text").otherwise("quarantine").alias("outcome"),
            )
        )
        return _deduplicate_by_id(outcomes, "record_id")

    def _stored(self, outcome: str) -> DataFrame:
        return self.appended(self._outcomes(), "articles").filter(
            col("outcome") == outcome
        )


class RequestResponsePairs(TableJob):
    """Appends a row for each response and the request it answers, whichever comes first.

    The table keeps ids, the URL, the method and the status of all records, never a body. Each batch's
    new records are joined with it as ordinary tables, so any number of responses may share a request.
    """

    _DETAILS = "url string, method string, status int"

    def __init__(self, records: DataFrame, folder: str):
        schema = f"record_id bigint, is_request boolean, link string, {self._DETAILS}"
        values = {
            name: any_value(name)
            for name in ("is_request", "link", "url", "method", "status")
        }
        super().__init__(records, folder, "records", schema, ["record_id"], **values)

    def take_in(self, batch: DataFrame, name: str) -> None:
        # Once stored, a small batch is known to be small, and the table is scanned without a shuffle.
        arrived = materialise(self._linked(batch).distinct(), "arrived")
        stored = self.table.unmerged_rows()
        repeated = stored.join(arrived, "record_id", "left_semi")
        new = materialise(arrived.join(repeated, "record_id", "left_anti"), "new")
        pairs = self._pairs(new, stored.unionByName(new)).unionByName(
            self._pairs(stored, new)
        )
        self.table.upsert(name, new, pairs=pairs)

    def result(self) -> DataFrame:
        return self.table.read(
            "pairs", f"response_id bigint, request_id bigint, {self._DETAILS}"
        )

    @staticmethod
    def _linked(records: DataFrame) -> DataFrame:
        is_request = col("record_type") == responses.REQUEST
        link_header = when(is_request, "WARC-Record-ID").otherwise("WARC-Concurrent-To")
        described = records.filter(
            col("record_type").isin(responses.REQUEST, responses.RESPONSE)
        ).select(
            "record_id",
            is_request.alias("is_request"),
            get(F.filter("headers", lambda header: header["name"] == link_header), 0)[
                "value"
            ].alias("link"),
            when(~is_request, col("target_uri")).alias("url"),
            when(is_request, _extract_start_line_field(http.REQUEST_LINE, 1)).alias(
                "method"
            ),
            when(
                ~is_request, _extract_start_line_field(http.STATUS_LINE, 2).cast("int")
            ).alias("status"),
        )
        return described.dropna(subset="link")

    @staticmethod
    def _pairs(answering: DataFrame, asking: DataFrame) -> DataFrame:
        answers = answering.filter("NOT is_request").selectExpr(
            "record_id AS response_id", "link", "url", "status"
        )
        requests = asking.filter("is_request").selectExpr(
            "record_id AS request_id", "link", "method"
        )
        return join_lookup(answers, requests, ["link"]).select(
            "response_id", "request_id", "url", "method", "status"
        )


def _deduplicate_by_id(rows: DataFrame, id_name: str) -> DataFrame:
    """One row per id, however late its copies come.

    A stream's ``dropDuplicates`` shuffles every copy to the task that holds the id's state. Thinning
    each batch of rows first keeps a flood of copies of one record away from that task.
    """

    def thin(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, firsts = np.unique(batch[id_name].to_numpy(), return_index=True)
            yield batch.take(firsts)

    return rows.mapInArrow(thin, rows.schema).dropDuplicates([id_name])


def _extract_start_line_field(pattern: str, group: int) -> Column:
    return regexp_extract(http.message_head(col("body"), pattern), pattern, group)
