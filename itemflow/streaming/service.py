"""The complete item service as a single streaming job."""

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.operators.export import PAGE_SIZE, merge_envelope_pages
from itemflow.operators.list_answers import (
    LIST_RESPONSE_SCHEMA,
    LIST_REQUEST_SCHEMA,
    build_list_responses,
    reconstruct_listing,
    select_list_requests,
)
from itemflow.operators.loader_runs import (
    WRITE_SCHEMA,
    get_loaded_rows,
    build_write_log,
    roll_back_writes,
)
from itemflow.operators.replay import replay_item_requests
from itemflow.operators.responses import RESPONSE_SCHEMA, build_responses
from itemflow.operators.routing import route_requests
from itemflow.operators.seeds import (
    ENTRY_SCHEMA,
    select_rejected_entries,
    parse_seed_entries,
)
from itemflow.plans.latest import get_latest_per_key
from itemflow.plans.materialize import saved
from itemflow.plans.pruning import build_key_pushdown_filter
from itemflow.plans.slices import bigint_array
from itemflow.schemas import ITEM_SCHEMA, WRITE_ORDER
from itemflow.sources.batches import BatchLog, KeyedTable
from itemflow.sources.folders import join_path
from itemflow.sources.seed_files import read_seed_files
from itemflow.sources.tables import create_empty_df
from itemflow.streaming.job import StreamJob, deduplicate_against_log

_ROUTED_SCHEMA = (
    "seq bigint, ts timestamp_ntz, route string, item_id string, "
    "created_at_arg string, updated_at_arg string, body string"
)
_FIRST_SEQ, _LAST_SEQ = -(2**63), 2**63 - 1


class ServiceStream(StreamJob):
    """Write ``responses`` for live gateway requests while bulk loader runs modify the same ``items`` table.

    Requests and runs are applied in order of their shared ``seq``, with runs first on ties. Redeliveries are
    deduplicated. Every run reloads its file from ``seeds_path``. Create requests get a response but persist nothing.

    A batch processes all events from its minimum ``seq`` onward. With in-order delivery, those are just its own rows.
    For a late row, it rolls back subsequent writes using their logged before-images and replays that range. The new
    responses supersede the earlier ones, so the result is independent of batching and delivery order.

    A list response is a delta from the previous one with the same sort order. Only batches with list requests scan the
    table, sorting its keys and timestamps once for all requests; other batches read only the buckets for their keys.
    """

    feeds = ("gateway_requests", "bulk_arrivals")
    feeds_share_seq = True

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        items: DataFrame,
        seeds_path: str,
        table_name: str,
        seed_format: str = "parquet",
    ):
        super().__init__(spark, out_dir)
        self.stored = items
        self.seeds = seeds_path, seed_format
        self.table_name = table_name
        self.table = KeyedTable(spark, join_path(out_dir, "items"), ITEM_SCHEMA)

        def create_log(
            name: str, schema: str, partition_by: str | None = None
        ) -> BatchLog:
            return BatchLog(spark, join_path(out_dir, name), schema, partition_by)

        self.requests = create_log("requests", _ROUTED_SCHEMA)
        self.arrivals = create_log("arrivals", "seq bigint, file_path string")
        self.entries = create_log("entries", ENTRY_SCHEMA, partition_by="outcome")
        self.loads = create_log("loads", f"seq bigint, {ITEM_SCHEMA}")
        self.last_lists = create_log("last_lists", LIST_REQUEST_SCHEMA)
        self.writes = create_log("writes", WRITE_SCHEMA)
        self.responses = create_log("responses", RESPONSE_SCHEMA)

    def prepare(self) -> None:
        self.table.start_from(self.stored)

    def combine(self, *streams: DataFrame) -> DataFrame:
        requests, arrivals = streams
        return requests.unionByName(arrivals, allowMissingColumns=True)

    def process(self, batch: DataFrame, version: int) -> None:
        self._record(batch, version)
        seq_ranges = self._spans(version + 1)
        start_seq = seq_ranges.get(version, (_LAST_SEQ,))[0]
        replay_batch_ids = [
            batch_id
            for batch_id, (_, max_seq) in seq_ranges.items()
            if max_seq >= start_seq
        ]
        routed, loads = (
            log.batches(replay_batch_ids).where(F.col("seq") >= start_seq)
            for log in (self.requests, self.loads)
        )

        keys = (
            loads.select("item_id").union(routed.select("item_id").dropna()).distinct()
        )
        affected_items = saved(
            self._as_of(self.table.matching(keys, version), start_seq, version),
            "touched-items",
        )
        item_responses = saved(
            replay_item_requests(affected_items, routed, loads), "answers"
        )
        writes = self.writes.append(
            version, build_write_log(affected_items, loads, item_responses)
        )
        self.table.publish(
            version, get_latest_per_key(writes.drop("before"), order=WRITE_ORDER)
        )
        list_responses = self._answer_lists(
            routed, start_seq, min(replay_batch_ids, default=version), version
        )
        self.responses.write(
            version, build_responses(routed, item_responses, list_responses)
        )

    def result(self) -> DataFrame:
        return self._standing(
            self.responses, _FIRST_SEQ, self.responses.last_number() + 1
        )

    def listing(self, seq: int, page_size: int = PAGE_SIZE) -> DataFrame:
        """Reconstruct the paginated result of a list request using only the response log."""
        return reconstruct_listing(
            self.result().dropna(subset="item_count"), seq, page_size
        )

    def list_body(self, seq: int) -> DataFrame:
        """Return a listing as one ``{"data": [...]}`` document, split into consecutive rows for ``write.text``."""
        return merge_envelope_pages(self.listing(seq))

    def quarantine(self) -> DataFrame:
        """Return the distinct files and entries rejected by loader runs, with the rejection reason."""
        return select_rejected_entries(self.entries.read()).distinct()

    def _record(self, batch: DataFrame, version: int) -> None:
        """Log new requests and loader runs, along with the rows those runs load."""
        is_loader_run = F.col("file_path").isNotNull()
        routed = self.requests.append(
            version,
            deduplicate_against_log(
                route_requests(batch.where(~is_loader_run)), self.requests, version
            ),
        )
        self.last_lists.write(version, self._last_lists(routed, version - 1))
        runs = batch.where(is_loader_run).select(*self.arrivals.columns)
        runs = self.arrivals.append(
            version, deduplicate_against_log(runs, self.arrivals, version)
        )
        paths = runs.select("file_path").distinct()
        files = (
            read_seed_files(self.spark, *self.seeds)
            .where(build_key_pushdown_filter(paths))
            .join(paths, "file_path", "left_semi")
        )
        self.loads.write(
            version,
            get_loaded_rows(
                runs,
                self.entries.append(version, parse_seed_entries(files)),
                self.table_name,
            ),
        )

    def _last_lists(self, routed: DataFrame, version: int) -> DataFrame:
        """Return the latest list request per sort order across ``routed`` and all batches through ``version``."""
        return get_latest_per_key(
            self.last_lists.batch(version).unionByName(select_list_requests(routed)),
            ["order_no"],
        )

    def _spans(self, before_version: int) -> dict[int, tuple[int, int]]:
        """Return the minimum and maximum ``seq`` of each batch, oldest batch first."""
        seq_ranges = self.requests.seq_ranges(before_version)
        for batch_id, arrival_range in self.arrivals.seq_ranges(before_version).items():
            bounds = arrival_range + seq_ranges.get(batch_id, ())
            seq_ranges[batch_id] = min(bounds), max(bounds)
        return dict(sorted(seq_ranges.items()))

    def _standing(
        self, log: BatchLog, start_seq: int, before_version: int
    ) -> DataFrame:
        """Return the writes or responses from ``start_seq`` onward that no later replay has superseded."""
        seq_ranges = self._spans(before_version)
        cutoffs = {}
        cutoff_seq = _LAST_SEQ
        running_max_seqs = accumulate(
            (max_seq for _, max_seq in seq_ranges.values()), max
        )
        for batch_id, running_max_seq in reversed(
            list(zip(seq_ranges, running_max_seqs))
        ):
            if min(running_max_seq, cutoff_seq) >= max(
                start_seq, seq_ranges[batch_id][0]
            ):
                cutoffs[batch_id] = cutoff_seq
            cutoff_seq = min(cutoff_seq, seq_ranges[batch_id][0] - 1)
        oldest_batch_id = min(cutoffs, default=before_version)
        cutoff_array = bigint_array(
            cutoffs.get(batch_id, 0)
            for batch_id in range(oldest_batch_id, before_version)
        )
        is_current = F.col("seq").between(
            start_seq, F.get(cutoff_array, F.col("batch").cast("int") - oldest_batch_id)
        )
        return log.batches(cutoffs, numbered=True).where(is_current).drop("batch")

    def _as_of(self, items: DataFrame, seq: int, version: int) -> DataFrame:
        """Roll back rows published before ``version`` to their state just before ``seq``."""
        return roll_back_writes(items, self._standing(self.writes, seq, version))

    def _answer_lists(
        self, routed: DataFrame, start_seq: int, oldest_batch_id: int, version: int
    ) -> DataFrame:
        """Build list responses from ``start_seq`` onward, using each sort order's previous request as the baseline."""
        list_requests = select_list_requests(routed)
        sort_orders = [
            order_no
            for (order_no,) in list_requests.select("order_no").distinct().collect()
        ]
        if not sort_orders:
            return create_empty_df(self.spark, LIST_RESPONSE_SCHEMA)
        earlier_requests = self.requests.read(
            version + 1, after=oldest_batch_id - 1
        ).where(F.col("seq") < start_seq)
        baseline_requests = saved(
            self._last_lists(earlier_requests, oldest_batch_id - 1).where(
                F.col("order_no").isin(sort_orders)
            ),
            "last-lists",
        )
        snapshot_seq = min(
            (request["seq"] + 1 for request in baseline_requests.collect()),
            default=start_seq,
        )
        items = self._as_of(self.table.read(version), snapshot_seq, version)
        writes = self._standing(self.writes, snapshot_seq, version + 1)
        return build_list_responses(
            items,
            writes,
            list_requests.unionByName(baseline_requests),
            from_seq=start_seq,
        )
