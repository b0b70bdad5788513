"""Structured Streaming versions of the feed jobs.

Each ``start_*`` function takes a streaming DataFrame of landed rows (any
streaming source with the landed-table columns), the output location and
a checkpoint location, and returns the started ``StreamingQuery``; the
matching ``read_*`` function returns the current result as a batch
DataFrame.  State lives in the checkpoint, and outputs are either Spark's
exactly-once file sink or tables whose batches a replayed micro-batch
overwrites, so a restart neither loses nor doubles rows.

``trigger`` is passed to ``DataStreamWriter.trigger``; the default
processes what has landed and stops (``availableNow``), the usual way to
run a stream as a scheduled job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetrecon.operators.joins import customer_join, lookup_join, within_rows
from fleetrecon.plans.advisories import ADVISORY_ID, bulletin_weights, is_critical
from fleetrecon.plans.lookups import CATALOG_BROADCAST_ROWS, CONTRACT_COLUMNS
from fleetrecon.plans.landing import ingest_rows
from fleetrecon.plans.bridge import BRIDGE_SOURCES, candidate_pairs, id_bridge_of
from fleetrecon.plans.report import COUNT_COLUMNS, REPORT_COLUMNS
from fleetrecon.plans.reports import bridged_report_rows, full_report_rows
from fleetrecon.session import materialize, remove_table, write_table
from fleetrecon.sources import pages as P
from fleetrecon.sources.tables import FEEDS
from fleetrecon.streaming.sinks import BATCH_COL, BatchLog, KeyedTable

AVAILABLE_NOW = {"availableNow": True}
#: Keeps state on disk, so that it may outgrow the executors' memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _bounded_static(df: DataFrame) -> DataFrame:
    """A static lookup of a stream-static join, broadcast only if its checked size allows it."""
    return F.broadcast(df) if within_rows(df, CATALOG_BROADCAST_ROWS) else df


def _start(df: DataFrame, checkpoint: str, trigger: dict | None, output_mode: str,
           batch_fn=None, path: str | None = None) -> StreamingQuery:
    """Start ``df`` with a checkpoint: into ``batch_fn`` per micro-batch, else a parquet sink."""
    df.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    w = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    w = w.trigger(**(trigger or AVAILABLE_NOW))
    if batch_fn is not None:
        return w.foreachBatch(batch_fn).start()
    return w.format("parquet").option("path", path).start()


# --- advisory counts ---------------------------------------------------------

ROLLUP_SCHEMA = "customerId bigint, neInstanceId bigint, advisories bigint, critical bigint"


def start_advisory_rollup(findings: DataFrame, advisory_bulletins: DataFrame, out: str,
                          checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep per-device total and critical finding pairs current as findings land."""
    weights = _bounded_static(bulletin_weights(advisory_bulletins))
    counts = (findings.where(F.col("neInstanceId").isNotNull())
              .join(weights, ADVISORY_ID, "left")
              .groupBy("customerId", "neInstanceId")
              .agg(F.sum(F.coalesce("bulletins", F.lit(1))).cast("bigint").alias("advisories"),
                   F.sum(F.coalesce("critical_bulletins", F.lit(0))).cast("bigint")
                    .alias("critical")))
    return _start(counts, checkpoint, trigger, "update", rollup_table(out).write)


def rollup_table(out: str) -> KeyedTable:
    return KeyedTable(out, ["customerId", "neInstanceId"], ROLLUP_SCHEMA)


def read_advisory_rollup(spark: SparkSession, out: str) -> DataFrame:
    return rollup_table(out).rows(spark)


ALERT_COLUMNS = ["customerId", "seq", "bulletinSeq", "neInstanceId", ADVISORY_ID, "fetchedAt"]


def start_critical_findings(findings: DataFrame, advisory_bulletins: DataFrame, out: str,
                            checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each (finding, Critical bulletin row) pair to an alert table, exactly once."""
    critical = _bounded_static(
        advisory_bulletins.where(is_critical(F.col("securityImpactRating")))
        .select(ADVISORY_ID, F.col("seq").alias("bulletinSeq")))
    alerts = findings.join(critical, ADVISORY_ID, "inner").select(*ALERT_COLUMNS)
    return _start(alerts, checkpoint, trigger, "append", path=out)


def read_critical_findings(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).select(*ALERT_COLUMNS)


# --- first contract per serial ------------------------------------------------

FIRST_CONTRACT_COLUMNS = ["customerId", "serialNumber", "seq", *CONTRACT_COLUMNS]


def start_first_contract(coverage: DataFrame, out: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Keep the lowest-seq contract line per (tenant, serial), late arrivals included."""
    first = (coverage.groupBy("customerId", "serialNumber")
             .agg(F.min(F.struct("seq", *CONTRACT_COLUMNS)).alias("first"))
             .select("customerId", "serialNumber", "first.*"))
    return _start(first, checkpoint, trigger, "update", first_contract_table(out).write)


def first_contract_table(out: str) -> KeyedTable:
    schema = ("customerId bigint, serialNumber string, seq bigint, "
              + ", ".join(f"{c} string" for c in CONTRACT_COLUMNS))
    return KeyedTable(out, ["customerId", "serialNumber"], schema)


def read_first_contract(spark: SparkSession, out: str) -> DataFrame:
    return first_contract_table(out).rows(spark).select(*FIRST_CONTRACT_COLUMNS)


# --- landed pages ---------------------------------------------------------------

PAGE_SCHEMA = ("customerId bigint, feed string, page int, bad boolean, elements bigint, last_fetched timestamp")
LANDING_SCHEMA = ("customerId bigint, feed string, pages bigint, bad_pages bigint, "
                  "records bigint, last_fetched timestamp")


class LandingCounts:
    """Pages, bad pages, records and latest landing of each feed, kept in a table.

    The stream's state holds a small row for each page: of several copies one
    that parses counts, then the latest, so a page that is fetched again
    repairs its feed.  A batch counts only the feeds anew that it touches.
    """

    def __init__(self, out: str):
        self.pages = KeyedTable(f"{out.rstrip('/')}/pages", P.PAGE_KEYS, PAGE_SCHEMA)
        self.counts = KeyedTable(f"{out.rstrip('/')}/counts", P.FEED_KEYS, LANDING_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self.pages.write(batch.select(*P.PAGE_KEYS, "best.bad", "best.elements", "last_fetched"), batch_id)
        touched = self.pages.changes.rows(spark).where(F.col(BATCH_COL) == batch_id).select(*P.FEED_KEYS).distinct()
        counts = self.pages.rows(spark).join(touched, P.FEED_KEYS, "left_semi").groupBy(*P.FEED_KEYS).agg(
            F.count(F.lit(1)).alias("pages"), F.count_if("bad").alias("bad_pages"),
            F.sum("elements").alias("records"), F.max("last_fetched").alias("last_fetched"))
        self.counts.write(counts, batch_id)


def start_landing_counts(feed_pages: DataFrame, out: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Keep the counts of each feed current while pages land; see ``LandingCounts``."""
    bad = F.col("status") == P.UNPARSABLE
    best = F.struct((~bad).alias("parses"), "fetchedAt", "body_hash", bad.alias("bad"),
                    F.when(bad | F.col("all_data").isNull(), 0).otherwise(F.size("all_data")).cast("bigint").alias("elements"))
    pages = P.parse_pages_rows(feed_pages).groupBy(*P.PAGE_KEYS).agg(
        F.max(best).alias("best"), F.max("fetchedAt").alias("last_fetched"))
    return _start(pages, checkpoint, trigger, "update", LandingCounts(out).process)


def read_landing_counts(spark: SparkSession, out: str) -> DataFrame:
    return LandingCounts(out).counts.rows(spark)


FRONTIER_SCHEMA = "customerId bigint, feed string, last_page int, ended boolean"
WAITING_SCHEMA = ("customerId bigint, feed string, page int, fetchedAt timestamp, status string, declared_pages int, "
                  "n_records int, held_in bigint, gone boolean")


class PageIngest:
    """Incremental page ingest: accepted records of each feed, each emitted once.

    The frontier is the last page that a sequential reader has accepted, and
    whether it ended the feed.  Pages beyond it wait, as a small row each
    that names the batch holding the parsed page.  A batch looks only at its
    own feeds: their waiting pages and the new ones move the frontier on, and
    the pages passed are read from the batches that hold them.  Of several
    copies of a waiting page one that parses counts, then the latest, so a
    torn page that is fetched again repairs its feed.  All decisions derive
    from what earlier batches wrote, so a replayed batch repeats them.
    """

    def __init__(self, out: str):
        out = out.rstrip("/")
        self.pages, self.records = BatchLog(f"{out}/pages"), BatchLog(f"{out}/records")
        self.frontier = KeyedTable(f"{out}/frontier", P.FEED_KEYS, FRONTIER_SCHEMA)
        self.waiting = KeyedTable(f"{out}/waiting", P.PAGE_KEYS, WAITING_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self.pages.write(P.parse_pages(batch), batch_id)
        new = (self.pages.rows(spark).where(F.col(BATCH_COL) == batch_id)
               .select(*P.PAGE_KEYS, *P.META_COLUMNS, F.col(BATCH_COL).cast("bigint").alias("held_in")))
        touched = new.select(*P.FEED_KEYS).distinct()
        held = self.waiting.rows(spark, before=batch_id).join(touched, P.FEED_KEYS, "left_semi").drop("gone")
        details = F.struct(*P.META_COLUMNS, "held_in")
        best = (new.unionByName(held).groupBy(*P.PAGE_KEYS)
                .agg(F.max_by(details, F.struct(F.col("status") != P.UNPARSABLE, "fetchedAt", "held_in")).alias("d"))
                .select(*P.PAGE_KEYS, "d.*"))
        before = self.frontier.rows(spark, before=batch_id)
        state = write_table(customer_join(best, before, P.FEED_KEYS, salt_by=["page"])
                            .withColumn("last_page", F.coalesce("last_page", F.lit(0)))
                            .where((F.col("page") > F.col("last_page")) & F.expr("ended IS NOT TRUE")), "waiting-pages")
        open_pages = spark.read.parquet(state)
        # counted from the frontier, the next page is page 1
        ahead = open_pages.select(*P.FEED_KEYS, (F.col("page") - F.col("last_page")).alias("page"), "status",
                                  (F.col("declared_pages") - F.col("last_page")).alias("declared_pages"), "n_records")
        moved = P.feed_cutoff(ahead).select(*P.FEED_KEYS, F.col("last_page").alias("steps"),
                                            F.col("stop_status").isNull().alias("ends"))
        judged_path = write_table(customer_join(open_pages, moved, P.FEED_KEYS, salt_by=["page"])
                                  .withColumn("passed", F.col("page") <= F.col("last_page") + F.col("steps")), "judged-pages")
        judged = spark.read.parquet(judged_path)
        passed = judged.where("passed").select(*P.PAGE_KEYS, F.col("held_in").alias(BATCH_COL))
        payload = self.pages.rows(spark).join(passed, [*P.PAGE_KEYS, BATCH_COL], "left_semi")
        self.records.write(ingest_rows(P.page_records(payload)), batch_id)
        self.waiting.write(judged.where((F.col("held_in") == batch_id) | F.col("passed") | F.col("ends")).select(
            *P.PAGE_KEYS, *P.META_COLUMNS, "held_in", (F.col("passed") | F.col("ends")).alias("gone")), batch_id)
        self.frontier.write(judged.where("steps > 0").groupBy(*P.FEED_KEYS).agg(
            F.max(F.col("last_page") + F.col("steps")).cast("int").alias("last_page"), F.max("ends").alias("ended")), batch_id)
        remove_table(spark, state)
        remove_table(spark, judged_path)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.records.rows(spark, INGEST_SCHEMA).drop(BATCH_COL)


INGEST_SCHEMA = ("customerId bigint, feed string, seq bigint, hwInstanceId string, "
                 "neInstanceId string, securityAdvisoryInstanceId string, "
                 "hwEolInstanceId string, record string")


def start_page_ingest(feed_pages: DataFrame, out: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Ingest page envelopes as they land; see ``PageIngest``."""
    return _start(feed_pages, checkpoint, trigger, "append", PageIngest(out).process)


def read_page_ingest(spark: SparkSession, out: str) -> DataFrame:
    return PageIngest(out).read(spark)


# --- the reports, kept current -------------------------------------------------

REPORT_SCHEMA = ", ".join(f"{c} {'bigint' if c in COUNT_COLUMNS else 'string'}" for c in REPORT_COLUMNS)


def matching(df: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``df`` whose ``keys`` occur in ``wanted``; a null key matches a null key."""
    return lookup_join(df, wanted.select(*keys).distinct(), keys, how="inner")


class ReportRefresh:
    """Keep a report current while its feeds land.

    The landed rows of all feeds arrive as one stream of (feed, row as
    JSON).  A batch appends them, typed, to one ``BatchLog`` per feed, finds
    the report rows that they can change, and makes only those anew.  A batch
    that holds a good share of all landed rows names most devices, and finding
    and merging its changes would move more data than the report does: then
    the whole report is made anew.  As the share is fixed, all such reports
    together read at most ``1 / WHOLE_SHARE`` times what lands.
    """

    WHOLE_SHARE = 0.1

    def __init__(self, out: str, schemas: dict[str, str]):
        self.out, self.schemas = out.rstrip("/"), schemas
        self.feeds = {f: BatchLog(f"{self.out}/feeds/{f}") for f in schemas}

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        for feed, schema in self.schemas.items():
            rows = batch.where(F.col("feed") == feed).select(F.from_json("row", schema).alias("r")).select("r.*")
            self.feeds[feed].write(rows, batch_id)
        batch.unpersist()
        landed = {f: self.feeds[f].rows(spark, s).where(F.col(BATCH_COL) <= batch_id) for f, s in self.schemas.items()}
        new = {f: df.where(F.col(BATCH_COL) == batch_id).drop(BATCH_COL) for f, df in landed.items()}
        rows = {f: df.drop(BATCH_COL) for f, df in landed.items()}
        batches = reduce(DataFrame.union, [df.select(BATCH_COL) for df in landed.values()])
        n_landed, n_new = batches.agg(F.count(BATCH_COL), F.count_if(F.col(BATCH_COL) == batch_id)).first()
        if n_new >= self.WHOLE_SHARE * n_landed:
            self.report.replace(self.all_rows(rows), batch_id)
        else:
            self.report.write(self.changed_rows(rows, new), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.report.rows(spark)


class FullReportRefresh(ReportRefresh):
    """The full report by hardware row.

    A row is made anew if it landed, or if its device, serial or item is named
    by a row that landed.  Bulletins are looked up backwards: a changed one
    leads to the devices and items whose findings and notices name it.
    """

    def __init__(self, out: str, schemas: dict[str, str]):
        super().__init__(out, schemas)
        self.report = KeyedTable(f"{self.out}/report", ["customerId", "seq"], f"customerId bigint, seq bigint, {REPORT_SCHEMA}")

    def all_rows(self, landed: dict[str, DataFrame]) -> DataFrame:
        return full_report_rows(*[landed[f] for f in FEEDS])

    def changed_rows(self, landed: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
        def naming(feed: str, catalog: str, key: str) -> DataFrame:
            """Rows that landed, and earlier ones whose bulletin did."""
            return new[feed].unionByName(landed[feed].join(new[catalog].select(key).distinct(), key, "left_semi")
                                         .select(*new[feed].columns))

        device, serial, item = ["customerId", "neInstanceId"], ["customerId", "serialNumber"], ["customerId", "hwInstanceId"]
        findings = naming("advisories", "advisory_bulletins", ADVISORY_ID)
        notices = naming("eol_notices", "eol_bulletins", "hwEolInstanceId")
        hardware, touched = landed["hardware"], F.lit(False)
        for i, (rows, keys) in enumerate((
                (new["hardware"], ["customerId", "seq"]), (new["coverage"], serial), (notices, item),
                (new["network_elements"].select(*device).union(findings.select(*device)), device))):
            hardware = lookup_join(hardware, rows.select(*keys).distinct().withColumn(f"__t{i}", F.lit(True)), keys)
            touched |= F.coalesce(f"__t{i}", F.lit(False))
        hardware = materialize(hardware.where(touched).select(*landed["hardware"].columns), "changed-hardware")
        return full_report_rows(
            hardware, matching(landed["network_elements"], hardware, device), matching(landed["coverage"], hardware, serial),
            matching(landed["advisories"], hardware, device), landed["advisory_bulletins"],
            matching(landed["eol_notices"], hardware, item), landed["eol_bulletins"])


class BridgedReportRefresh(ReportRefresh):
    """The bridged report by serial.

    A row that lands can move its device to another serial.  So all rows are
    made anew of every serial that a landed row names, or that was ever offered
    for a device it names: the serial that loses the device is among them, and
    its rows are taken back.
    """

    def __init__(self, out: str, schemas: dict[str, str]):
        super().__init__(out, schemas)
        self.report = KeyedTable(f"{self.out}/report", ["customerId", "Serial_Number"],
                                 f"customerId bigint, seq bigint, bridgedElementId bigint, {REPORT_SCHEMA}")

    def all_rows(self, landed: dict[str, DataFrame]) -> DataFrame:
        return bridged_report_rows(landed["hardware"], landed["network_elements"], landed["coverage"])

    def changed_rows(self, landed: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
        device, serial = ["customerId", "neInstanceId"], ["customerId", "serialNumber"]
        pairs = candidate_pairs(landed["hardware"], landed["coverage"])
        named = new["hardware"].select(*device).union(new["coverage"].select(*device)).union(new["network_elements"].select(*device))
        serials = materialize(
            new["hardware"].select(*serial).union(new["coverage"].select(*serial))
            .union(pairs.join(named.distinct(), device, "left_semi").select(*serial)).distinct(), "changed-serials")
        devices = materialize(pairs.join(serials, serial, "left_semi").select(*device).distinct(), "changed-devices")
        bridge = id_bridge_of(*[landed[f].join(devices, device, "left_semi") for f in BRIDGE_SOURCES])
        return bridged_report_rows(matching(landed["hardware"], serials, serial),
                                   landed["network_elements"].join(devices, device, "left_semi"),
                                   matching(landed["coverage"], serials, serial), bridge)


def feed_rows_stream(streams: dict[str, DataFrame]) -> DataFrame:
    """One stream of (customerId, feed, fetchedAt, row JSON) from per-feed streams."""
    parts = []
    for feed, df in streams.items():
        cust = F.col("customerId") if "customerId" in df.columns else F.lit(None).cast("bigint")
        parts.append(df.select(cust.alias("customerId"), F.lit(feed).alias("feed"),
                               "fetchedAt", F.to_json(F.struct(*df.columns)).alias("row")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _schemas(streams: dict[str, DataFrame]) -> dict[str, str]:
    return {f: df.schema.simpleString()[len("struct<"):-1].replace(":", " ") for f, df in streams.items()}


def start_full_report(streams: dict[str, DataFrame], out: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Keep the full report current from streams of the seven landed feeds."""
    return _start(feed_rows_stream(streams), checkpoint, trigger, "append", FullReportRefresh(out, _schemas(streams)).process)


def read_full_report(spark: SparkSession, out: str) -> DataFrame:
    return FullReportRefresh(out, {}).read(spark)


def start_bridged_report(streams: dict[str, DataFrame], out: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Keep the bridged report current from streams of hardware, devices and contracts."""
    return _start(feed_rows_stream(streams), checkpoint, trigger, "append", BridgedReportRefresh(out, _schemas(streams)).process)


def read_bridged_report(spark: SparkSession, out: str) -> DataFrame:
    return BridgedReportRefresh(out, {}).read(spark)
