"""The warehouse: partitioned Parquet tables that any later process can open.

Each table is a folder of Parquet partitions.  A merge writes the changed rows beside the
table without reading it; readers take the latest ones per key, and which of them were new
is counted for many merges at once, when it is asked for.  From time to time a merge first
writes the table anew, so that few such changes wait.  A repair
writes the partitions that it touches with Spark's dynamic partition overwrite; a full
load writes a new folder and then takes its name.  A small *record* beside the tables,
one JSON file each, says where a table lies and which columns it has.  It is written
after the data, so a run that stops in between leaves the old mark, and the next run
reads the same changes again.

In the session catalog ``<database>_data.<table>`` is the stored table,
``<database>_changes.<table>`` what was merged since it was written, and
``<database>.<table>`` a view of the table's present rows, without the partition column
and the bookkeeping of streams.
"""

from __future__ import annotations

import datetime as dt
import json
import threading
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from functools import lru_cache
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, _parse_datatype_string

from tidewater.functions.types import read_type
from tidewater.operators.stats import profile_delta
from tidewater.operators.upsert import INSERTED, ORIGIN, UPDATED, upsert
from tidewater.workspace import Workspace

#: Table property of the library's own catalog entries: the path of the table's record.
OWN_PROPERTY = "tidewater.record"
PART = "__part"
#: Number of the merge that wrote a changed row.  Number 0 holds a bare key for each further stored row with that key.
MERGE = "__merge"
#: Merges after which a table is written anew; Spark lists up to 32 folders without a job of its own.
MERGES_KEPT = 30
#: Changed rows after which a table is written anew: readers send a hash of each to every task.
CHANGES_KEPT = 10_000_000
#: So few changed rows may wait however small the table is.
CHANGES_FREE = 100_000
#: Hashes of up to so many keys are sent to every task, and changed rows beyond it are checked before they are written.
BROADCAST_KEYS = 2_000_000
FLOOR_MARK = dt.datetime(1900, 1, 1)
#: Record that each catalog name of a Spark application shows now.
_SHOWN: dict[tuple[str, str, str], str] = {}


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@lru_cache(maxsize=None)
def _read_as(column_type: str):
    return _parse_datatype_string(read_type(column_type))


def last_changes(columns: list[str], key: str, changes: str, repeated: bool, where: str = "true") -> str:
    """SQL for the rows that merges left: each key's rows of its last merge, as often as the table holds the key."""
    shown, k = ", ".join(map(quote, columns)), quote(key)
    more = f", count_if({MERGE} = 0) OVER (PARTITION BY {k}) AS __more" if repeated else ""
    copies = f"LATERAL VIEW explode(sequence(0, IF({k} IS NULL, 0, CAST(__more AS INT)))) AS __copy" if repeated else ""
    return f"""
        SELECT {shown} FROM (SELECT *, max({MERGE}) OVER (PARTITION BY {k}) AS __last{more} FROM {changes}) {copies}
        WHERE {MERGE} > 0 AND ({k} IS NULL OR {MERGE} = __last) AND {where}"""


def latest_rows(columns: list[str], key: str, stored: str, changes: str, repeated: bool) -> str:
    """SQL for a table's present rows: stored rows that no merge changed, and each key's rows of its last merge.

    Short hashes of the changed keys go to every task and leave few stored rows whose
    keys have to be compared, so the stored rows are not shuffled.
    """
    shown, k = ", ".join(map(quote, columns)), quote(key)
    hashes = f"(SELECT DISTINCT xxhash64({k}) AS __hash FROM {changes} WHERE {MERGE} > 0) h ON xxhash64(s.{k}) = h.__hash"
    return f"""
        SELECT /*+ BROADCAST(h) */ {shown} FROM {stored} s LEFT ANTI JOIN {hashes}
        UNION ALL
        SELECT {shown} FROM (SELECT /*+ BROADCAST(h) */ * FROM {stored} s LEFT SEMI JOIN {hashes}) s
        LEFT ANTI JOIN (SELECT {k} FROM {changes} WHERE {MERGE} > 0) c ON s.{k} = c.{k}
        UNION ALL {last_changes(columns, key, changes, repeated)}"""


class Merged(dict):
    """What a merge reports; the rows that it updated and inserted are counted when first asked for."""

    def __init__(self, seen: dict, count: Callable[[], tuple[int, int]]):
        super().__init__(seen)
        self._count = count

    def __missing__(self, name: str) -> int:
        if name not in (UPDATED, INSERTED):
            raise KeyError(name)
        self[UPDATED], self[INSERTED] = self._count()
        return self[name]


@dataclass(frozen=True)
class Layout:
    """How a table is cut into partitions: SQL over its columns that never yields NULL.

    ``aligned_keys`` are keys that determine the partition: rows with equal key values
    always share one (the sale date is part of the fact key; a key range follows from
    the key).  A merge on such a key rewrites only the partitions its rows fall in.
    """

    expression: str = "'all'"
    aligned_keys: tuple[str, ...] = ()


def key_range_layout(key: str, width: int, *same_rows: str) -> Layout:
    """Partitions of ``width`` consecutive values of a numeric key; ``same_rows`` are keys that follow from it."""
    return Layout(f"coalesce(CAST(floor(`{key}` / {int(width)}) AS STRING), 'none')", (key, *same_rows))


@dataclass(frozen=True)
class StoredTable:
    """A table's record.

    ``rows`` (without what merges added) and ``mark`` (greatest stamp) are None where
    they have to be read from the table.
    """

    location: str
    columns: tuple[tuple[str, str], ...]
    layout: Layout = Layout()
    hidden: tuple[str, ...] = ()  # bookkeeping columns that the table's users do not see
    rows: int | None = None
    mark: dt.datetime | None = None
    merges: int = 0  # merges since the table was written as a whole
    merge_key: str = ""
    changed: int = 0  # rows that these merges wrote
    repeated: bool = False  # whether stored rows share a merge key
    marks: tuple[dt.datetime | None, ...] = ()  # greatest stamp of the stored rows and of each merge, None if not known

    def to_json(self) -> str:
        return json.dumps(asdict(self), default=str)

    @classmethod
    def from_json(cls, text: str) -> StoredTable:
        d = json.loads(text)
        return cls(
            d["location"], tuple((c, t) for c, t in d["columns"]),
            Layout(d["layout"]["expression"], tuple(d["layout"]["aligned_keys"])), tuple(d["hidden"]),
            d["rows"], dt.datetime.fromisoformat(d["mark"]) if d["mark"] else None,
            d["merges"], d["merge_key"], d["changed"], d["repeated"],
            tuple(dt.datetime.fromisoformat(m) if m else None for m in d["marks"]),
        )

    @property
    def changes(self) -> str:
        """Folder of the merged rows, one folder per merge."""
        return f"{self.location}-changes"

    @property
    def read_schema(self) -> StructType:
        fields = [StructField(c, _read_as(t), True) for c, t in self.columns]
        return StructType([*fields, StructField(PART, StringType())])

    @property
    def changes_schema(self) -> StructType:
        return StructType([*self.read_schema.fields[:-1], StructField(MERGE, IntegerType())])


class Warehouse:
    """Landing (``raw``), staging views (``staging``), marts (``mart``) and audits (``audit``)."""

    def __init__(self, spark: SparkSession, workspace: Workspace, store: str | None = None, fresh: bool = False,
                 raw: str = "raw", staging: str = "staging", mart: str = "mart", audit: str = "audit"):
        """``store`` is the folder of the tables; a later process that names it finds them there.

        Without it new tables go to the run's workspace, and existing ones are taken
        from the session catalog.  ``fresh`` starts from nothing: tables that earlier
        runs stored are not read, and give way when written.
        """
        self.spark, self.workspace, self.fresh = spark, workspace, fresh
        self.store = (store or workspace.path("tables")).rstrip("/")
        self.raw, self.staging, self.mart, self.audit = raw, staging, mart, audit
        self._tables: dict[tuple[str, str], StoredTable] = {}
        self._partitions: dict[tuple[str, str], set[str]] = {}  # those that the catalog knows
        self._records: dict[tuple[str, str], str] = {}
        self.repeated_keys: dict[tuple[str, str], dict] = {}  # per mart and key column, one that made its last build fail
        self._counts: dict[str, list[tuple[int, int]]] = {}  # per location, rows updated and inserted by each merge
        self._latest: dict[str, StoredTable] = {}  # per location, its record after the last merge
        self._lock = threading.RLock()
        for db in (raw, staging, mart, audit, *(f"{d}_{kind}" for d in (raw, mart, audit) for kind in ("data", "changes"))):
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(db)}")

    # -- records -----------------------------------------------------------
    def exists(self, db: str, name: str) -> bool:
        with self._lock:
            if (db, name) not in self._tables and not self.fresh:
                self._open(db, name)
            return (db, name) in self._tables

    def _open(self, db: str, name: str) -> None:
        """Take up a table from the store, or else from the session catalog."""
        record = f"{self.store}/{db}/{name}.json"
        if not self.workspace.exists(record):
            record = self._own_record(f"{db}_data", name)
            if record is None:
                if self.spark.catalog.tableExists(f"{db}.{name}"):
                    raise ValueError(f"{db}.{name} is a table that this library did not make, so it cannot be loaded into")
                return
        self._tables[(db, name)] = StoredTable.from_json(self.workspace.read_text(record))
        self._records[(db, name)] = record
        self._show(db, name)

    def _own_record(self, db: str, name: str) -> str | None:
        if not self.spark.catalog.tableExists(f"{db}.{name}"):
            return None
        found = self.spark.sql(f"SHOW TBLPROPERTIES {quote(db)}.{quote(name)}").collect()
        return {r.key: r.value for r in found}.get(OWN_PROPERTY)

    def _keep(self, db: str, name: str, st: StoredTable) -> None:
        """Write the record; from then on the table is what it says."""
        with self._lock:
            record = self._records.setdefault((db, name), f"{self.store}/{db}/{name}.json")
            self._tables[(db, name)] = st
        self.workspace.write_text(record, st.to_json())

    def state(self, db: str, name: str) -> StoredTable:
        if not self.exists(db, name):
            raise KeyError(f"{db}.{name}")
        return self._tables[(db, name)]

    def columns(self, db: str, name: str, hidden: bool = False) -> list[tuple[str, str]]:
        st = self.state(db, name)
        return [c for c in st.columns if hidden or c[0] not in st.hidden]

    def tables(self, db: str) -> list[str]:
        return sorted(n for d, n in self._tables if d == db)

    # -- catalog -----------------------------------------------------------
    def _show(self, db: str, name: str) -> None:
        """Point the catalog names at the table."""
        st, record, stored = self._tables[(db, name)], self._records[(db, name)], f"{quote(f'{db}_data')}.{quote(name)}"
        with self._lock:
            self._make_way(db, name)
            self._make_way(f"{db}_data", name)
            self._make_way(f"{db}_changes", name)
            columns = ", ".join(f"{quote(c)} {t}" for c, t in [*st.columns, (PART, "string")])
            self.spark.sql(f"CREATE TABLE {stored} ({columns}) USING parquet PARTITIONED BY ({PART}) "
                           f"LOCATION '{st.location}' TBLPROPERTIES ('{OWN_PROPERTY}'='{record}')")
            self._partitions[(db, name)] = set()
            self._add_partitions(db, name, self._partitions_in(st.location))
            if st.merges:
                self._show_changes(db, name)
            self._show_columns(db, name)
            _SHOWN[(self.spark.sparkContext.applicationId, db, name)] = record

    def _show_changes(self, db: str, name: str) -> None:
        st = self._tables[(db, name)]
        columns = ", ".join(f"{quote(c)} {t}" for c, t in [*st.columns, (MERGE, "int")])
        self.spark.sql(f"CREATE TABLE {self.qualified(f'{db}_changes', name)} ({columns}) USING parquet PARTITIONED BY ({MERGE}) "
                       f"LOCATION '{st.changes}' TBLPROPERTIES ('{OWN_PROPERTY}'='{self._records[(db, name)]}')")
        self._add_merges(db, name, range(st.merges + 1))

    def _add_merges(self, db: str, name: str, merges) -> None:
        specs = " ".join(f"PARTITION ({MERGE}={n})" for n in merges)
        self.spark.sql(f"ALTER TABLE {self.qualified(f'{db}_changes', name)} ADD IF NOT EXISTS {specs}")

    def _show_columns(self, db: str, name: str) -> None:
        st, shown = self._tables[(db, name)], [c for c, _ in self.columns(db, name)]
        stored, changes = self.qualified(f"{db}_data", name), self.qualified(f"{db}_changes", name)
        rows = latest_rows(shown, st.merge_key, stored, changes, st.repeated) if st.merges else f"SELECT {', '.join(map(quote, shown))} FROM {stored}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(db, name)} "
                       f"TBLPROPERTIES ('{OWN_PROPERTY}'='{self._records[(db, name)]}') AS {rows}")

    def _add_partitions(self, db: str, name: str, values: list[str]) -> None:
        new = sorted(set(values) - self._partitions[(db, name)])
        if new:
            specs = " ".join(f"PARTITION ({PART}='{v}')" for v in new)
            self.spark.sql(f"ALTER TABLE {quote(f'{db}_data')}.{quote(name)} ADD IF NOT EXISTS {specs}")
            self._partitions[(db, name)].update(new)

    def _partitions_in(self, location: str) -> list[str]:
        folders = [f.rsplit("/", 1)[-1] for f in self.workspace.folders(location)]
        return [unquote(f.split("=", 1)[1]) for f in folders if f.startswith(f"{PART}=")]

    def _make_way(self, db: str, name: str) -> None:
        """Free a catalog name: the library's own entries are dropped (their files stay), others get a new name."""
        if not self.spark.catalog.tableExists(f"{db}.{name}"):
            return
        kind = "VIEW" if self.spark.catalog.getTable(f"{db}.{name}").tableType == "VIEW" else "TABLE"
        if self._own_record(db, name):
            self.spark.sql(f"DROP {kind} {self.qualified(db, name)}")
        else:
            self.spark.sql(f"ALTER {kind} {self.qualified(db, name)} RENAME TO {self.qualified(db, f'{name}_replaced_{uuid.uuid4().hex[:8]}')}")

    def register(self) -> None:
        """Point the catalog names at this warehouse's tables again, where another one has taken them."""
        app = self.spark.sparkContext.applicationId
        for db, name in list(self._tables):
            if _SHOWN.get((app, db, name)) != self._records[(db, name)]:
                self._show(db, name)

    def publish_view(self, name: str, select_sql: str) -> DataFrame:
        """``CREATE OR REPLACE VIEW staging.<name>``: the view stores no rows and follows its table."""
        key = (self.spark.sparkContext.applicationId, self.staging, name)
        if _SHOWN.get(key) != select_sql:
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(self.staging, name)} AS {select_sql}")
            _SHOWN[key] = select_sql
        return self.spark.table(f"{self.staging}.{name}")

    def qualified(self, db: str, name: str) -> str:
        return f"{quote(db)}.{quote(name)}"

    # -- reads -------------------------------------------------------------
    def read(self, db: str, name: str, partitions: list[str] | None = None, hidden: bool = False) -> DataFrame:
        """The table as it is now; ``partitions`` limits the read to those partition values."""
        st = self.state(db, name)
        df = self._stored(st)
        if st.merges:
            query = latest_rows([c for c, _ in st.columns], st.merge_key, "{stored}", "{changes}", st.repeated)
            df = self.spark.sql(query, stored=df, changes=self._changes(st))
        if partitions is not None:
            df = df.where((F.expr(st.layout.expression) if st.merges else F.col(PART)).isin(partitions))
        return df.drop(PART, *([] if hidden else st.hidden))

    def _stored(self, st: StoredTable) -> DataFrame:
        return self.spark.read.schema(st.read_schema).parquet(st.location)

    def _changes(self, st: StoredTable, since: int = 1) -> DataFrame:
        """What merges wrote from number ``since`` on, with the keys that stored rows share."""
        folders = [f"{st.changes}/{MERGE}={n}" for n in [0, *range(since, st.merges + 1)]]
        return self.spark.read.schema(st.changes_schema).option("basePath", st.changes).parquet(*folders)

    def changed_since(self, db: str, name: str, column: str, mark: dt.datetime) -> DataFrame:
        """Present rows whose ``column``, the table's stamp, is after ``mark``; files known to hold none are not read."""
        st, after = self.state(db, name), f"{quote(column)} > TIMESTAMP_NTZ'{mark}'"
        shown = [c for c, _ in self.columns(db, name)]
        if not st.merges:
            return self._stored(st).where(after).select(*map(quote, shown))
        newer = [m is None or m > mark for m in st.marks]
        since = next((n for n in range(1, st.merges) if newer[n]), st.merges)
        changes = self._changes(st, since)
        if since == st.merges and not st.repeated:  # nothing later can have replaced these rows
            rows = changes.where(f"{MERGE} > 0 AND {after}").select(*map(quote, shown))
        else:
            rows = self.spark.sql(last_changes(shown, st.merge_key, "{changes}", st.repeated, after), changes=changes)
        if newer[0]:
            changed = self._changes(st).where(f"{MERGE} > 0").select(quote(st.merge_key))
            rows = rows.unionByName(self._stored(st).where(after).join(changed, st.merge_key, "left_anti").select(*map(quote, shown)))
        return rows

    def row_count(self, db: str, name: str) -> int:
        return self.row_counter(db, name)()

    def row_counter(self, db: str, name: str) -> Callable[[], int]:
        """Gives the number of rows that the table has now, also when it is called after later merges."""
        st = self.state(db, name)
        if st.rows is None:
            st = replace(st, rows=self._stored(st).count())
            self._keep(db, name, st)
        return lambda: st.rows + sum(inserted for _, inserted in self._merge_counts(st)[:st.merges])

    def most_rows(self, db: str, name: str) -> int | None:
        """The table has no more rows than this; None if its stored rows were not counted yet."""
        st = self.state(db, name)
        return None if st.rows is None else st.rows + st.changed

    def _merge_counts(self, st: StoredTable) -> list[tuple[int, int]]:
        """Rows updated and inserted by each merge since the table was written, in one job for all of them."""
        if len(self._counts.get(st.location, [])) < st.merges:
            st, k = self._latest.get(st.location, st), quote(st.merge_key)
            found = self.spark.sql(f"""
                WITH changed AS (SELECT {k} AS k, {MERGE} AS merge, count(*) AS n FROM {{changes}} GROUP BY 1, 2),
                held AS (SELECT /*+ BROADCAST(h) */ DISTINCT {k} AS k FROM {{stored}} s
                         LEFT SEMI JOIN (SELECT DISTINCT xxhash64(k) AS hash FROM changed WHERE merge > 0) h ON xxhash64(s.{k}) = h.hash),
                told AS (SELECT c.merge, c.n, c.k IS NOT NULL AND (h.k IS NOT NULL OR row_number() OVER (PARTITION BY c.k ORDER BY c.merge) > 1) AS old,
                                1 + sum(IF(c.merge = 0, c.n, 0)) OVER (PARTITION BY c.k) AS copies
                         FROM changed c LEFT JOIN held h ON c.k = h.k)
                SELECT merge, sum(IF(old, copies, 0)) AS updated, sum(IF(old, 0, n)) AS inserted FROM told WHERE merge > 0 GROUP BY merge""",
                stored=self._stored(st), changes=self._changes(st)).collect()
            counts = {r.merge: (r.updated, r.inserted) for r in found}
            self._counts[st.location] = [counts[n] for n in range(1, st.merges + 1)]
        return self._counts.get(st.location, [])

    def mark(self, db: str, name: str, column: str, floor: dt.datetime = FLOOR_MARK) -> dt.datetime:
        """Greatest value of ``column`` in the table, or ``floor`` when it has none."""
        st = self.state(db, name)
        if st.mark is None and column in dict(st.columns):
            found = self.read(db, name).agg(F.max(quote(column))).first()[0]
            if found is not None:
                self._keep(db, name, replace(st, mark=found))
            return found or floor
        return st.mark or floor

    # -- writes ------------------------------------------------------------
    def create_empty(self, db: str, name: str, columns: list[tuple[str, str]], layout: Layout = Layout(), hidden: tuple[str, ...] = ()) -> None:
        """Create a table without rows; ``hidden`` names bookkeeping columns that only :meth:`read` can show."""
        st = StoredTable(self._new_location(db, name), tuple(columns), layout, hidden, rows=0)
        self.workspace.mkdirs(st.location)
        self._replace_with(db, name, st)

    def _new_location(self, db: str, name: str) -> str:
        return f"{self.store}/{db}/{name}/{uuid.uuid4().hex[:12]}"

    def _replace_with(self, db: str, name: str, st: StoredTable) -> None:
        with self._lock:
            old = self._tables.get((db, name))
            self._keep(db, name, st)
            self._show(db, name)
        if old is not None:
            self._remove_files(old)

    def _remove_files(self, st: StoredTable) -> None:
        if st.location in self._latest:  # merges of this run, whose reports may still be asked for their counts
            self._merge_counts(st)
            del self._latest[st.location]
        self.workspace.remove_made(st.location)
        self.workspace.remove_made(st.changes)

    def add_columns(self, db: str, name: str, columns: list[tuple[str, str]]) -> None:
        """Append columns at the end of the table; existing rows read NULL there, and no file is rewritten."""
        if columns:
            st = self.state(db, name)
            spec = ", ".join(f"{quote(c)} {t}" for c, t in columns)
            for kind in ["data", "changes"] if st.merges else ["data"]:
                self.spark.sql(f"ALTER TABLE {self.qualified(f'{db}_{kind}', name)} ADD COLUMNS ({spec})")
            self._keep(db, name, replace(st, columns=(*st.columns, *columns)))
            self._show_columns(db, name)

    def _write(self, df: DataFrame, st: StoredTable, mark_column: str | None, mode: str = "append", spread: bool = True) -> dict:
        """Write rows into the table's folder; returns what the write counted: rows and the greatest stamp.

        ``spread`` lets Spark size the files of each partition; without it the rows
        keep the tasks they come in.
        """
        present = set(df.columns)
        values = [f"CAST({quote(c) if c in present else 'NULL'} AS {read_type(t)}) AS {quote(c)}" for c, t in st.columns]
        rows = df.selectExpr(*values, f"{st.layout.expression} AS {PART}")
        if spread:
            rows = rows.hint("rebalance", PART)
        counts = ["count(*) AS rows", f"max({quote(mark_column)}) AS mark" if mark_column else "CAST(NULL AS timestamp_ntz) AS mark"]
        if mode == "overwrite":
            counts.append(f"collect_set({PART}) AS partitions")
        seen = Observation()
        # stamps ascend inside each file, so that a later "stamp > mark" read skips old row groups
        rows = rows.sortWithinPartitions(PART, *([mark_column] if mark_column else []))
        # hashed keys are hexadecimal text, which only an entropy coder makes smaller
        out = rows.observe(seen, *map(F.expr, counts)).write.option("compression", "zstd")
        out.partitionBy(PART).mode(mode).option("partitionOverwriteMode", "dynamic").parquet(st.location)
        return dict(seen.get)

    def replace(self, db: str, name: str, df: DataFrame, columns: list[tuple[str, str]] | None = None,
                mark_column: str | None = None, layout: Layout | None = None, spread: bool = True) -> dict:
        """Write ``df`` as the whole table; readers see the old one until it is complete.

        Without ``spread`` the rows come dealt out by the layout's partitions already.
        """
        if columns is None:
            columns = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
        st = StoredTable(self._new_location(db, name), tuple(columns), layout or Layout())
        self.workspace.mkdirs(st.location)
        seen = self._write(df, st, mark_column, spread=spread)
        self._replace_with(db, name, replace(st, rows=seen["rows"], mark=seen["mark"]))
        return seen

    def append(self, db: str, name: str, df: DataFrame, mark_column: str | None = None) -> dict:
        """Append rows matched by column name; absent columns are NULL."""
        st = self._settled(db, name, mark_column)
        seen = self._write(df, st, mark_column)
        self._written(db, name, self._partitions_in(st.location))
        marks = [m for m in (st.mark, seen["mark"]) if m]
        self._keep(db, name, replace(st, rows=None if st.rows is None else st.rows + seen["rows"], mark=max(marks) if len(marks) == 2 else None))
        return seen

    def _written(self, db: str, name: str, partitions: list[str]) -> None:
        """Tell the catalog that files of these partitions changed."""
        with self._lock:
            if self._records[(db, name)] == _SHOWN.get((self.spark.sparkContext.applicationId, db, name)):
                self._add_partitions(db, name, partitions)
                self.spark.catalog.refreshTable(f"{db}_data.{name}")

    def rewrite_partitions(self, db: str, name: str, partitions: list[str], change: Callable[[DataFrame], DataFrame],
                           mark_column: str | None = None) -> dict:
        """Put ``change(rows)`` in the place of the partitions' rows; all other partitions keep their files.

        ``change`` must not move rows to another partition.
        """
        seen = self._rewrite(db, name, partitions, change, mark_column)
        self._keep(db, name, replace(self.state(db, name), rows=None, mark=None))
        return seen

    def _settled(self, db: str, name: str, mark_column: str | None = None) -> StoredTable:
        """The table's record, after the table was written anew if merged rows lie beside it."""
        st = self.state(db, name)
        if st.merges:
            self.replace(db, name, self.read(db, name, hidden=True), list(st.columns), mark_column, st.layout)
            self._keep(db, name, replace(self.state(db, name), hidden=st.hidden, mark=st.mark))
        return self.state(db, name)

    def _rewrite(self, db, name, partitions, change, mark_column) -> dict:
        st = self._settled(db, name, mark_column)
        rows = change(self.read(db, name, partitions, hidden=True))
        seen = self._write(rows, st, mark_column, "overwrite", spread=len(partitions) > 1)
        for value in {*partitions} - {*seen["partitions"]}:  # no row is left: Spark overwrites only what it has rows for
            nothing = self.spark.createDataFrame([], StructType(st.read_schema.fields[:-1]))
            nothing.write.mode("overwrite").parquet(f"{st.location}/{PART}={value}")
        self._written(db, name, partitions)
        return seen

    def merge(self, db: str, name: str, delta: DataFrame, key: str, mark_column: str | None = None, most: int | None = None) -> dict:
        """Upsert ``delta`` into the table on ``key``, unless it holds a non-NULL key twice.

        The changed rows are written by the same job that checks them; the table is not
        read for it.  Returns the delta's ``rows``, the keys ``repeated`` in it (if there
        are any, the table stays as it is), its greatest stamp ``mark``, and the rows
        ``updated`` and ``inserted``.  ``most`` is a known upper bound of the delta's rows.
        """
        st, given = self.state(db, name), set(delta.columns)
        known = most is not None and most <= BROADCAST_KEYS
        complete = all(c in given for c, _ in st.columns)
        if not known or not complete:  # many changed rows are checked before they are written
            found = profile_delta(delta, key, mark_column)
            if found.duplicate_keys or not found.rows:
                return {"rows": found.rows, "repeated": found.duplicate_keys, "mark": found.max_stamp, UPDATED: 0, INSERTED: 0}
            if not complete:
                return {"rows": found.rows, "repeated": 0, "mark": found.max_stamp, **self._merge_anew(db, name, delta, key, mark_column)}
        waiting = max(CHANGES_FREE, min((st.rows or 0) / 2, CHANGES_KEPT))
        if st.merges >= MERGES_KEPT or (st.merges and (key != st.merge_key or st.changed > waiting)):
            st = self._settled(db, name, mark_column)
        number, k = st.merges + 1, quote(key)
        if number == 1:
            self.workspace.mkdirs(st.changes)
        values = ", ".join(f"CAST({quote(c)} AS {read_type(t)}) AS {quote(c)}" for c, t in st.columns)
        same = f"IF({k} IS NULL, 1, count(*) OVER (PARTITION BY {k}, __spread))" if known else "1"
        rows = delta.sparkSession.sql(f"""
            SELECT *, {same} AS __same FROM (SELECT {values}, IF({k} IS NULL, xxhash64(*), 0) AS __spread FROM {{delta}})""", delta=delta)
        watch = Observation()
        out = rows.observe(
            watch, F.expr("count(*) AS rows"), F.expr("CAST(round(sum(IF(__same > 1, 1 / __same, 0))) AS BIGINT) AS repeated"),
            F.expr(f"max({quote(mark_column)}) AS mark" if mark_column else "CAST(NULL AS timestamp_ntz) AS mark"))
        out.drop("__same", "__spread").write.option("compression", "zstd").mode("overwrite").parquet(f"{st.changes}/{MERGE}={number}")
        seen = {"rows": watch.get["rows"] or 0, "repeated": watch.get["repeated"] or 0, "mark": watch.get["mark"]}
        if not seen["rows"] or seen["repeated"]:
            return seen | {UPDATED: 0, INSERTED: 0}  # without a record the written rows are no part of the table, and the next merge replaces them
        if number == 1:
            st = replace(st, merge_key=key, repeated=self._note_repeated(st, key), marks=(st.mark,))
        # a greatest stamp below the old mark says nothing: the row that held the mark may have changed
        later = seen["mark"] is not None and st.mark is not None and seen["mark"] >= st.mark
        st = replace(st, mark=seen["mark"] if later else None, merges=number, changed=st.changed + seen["rows"], marks=(*st.marks, seen["mark"]))
        self._latest[st.location] = st
        self._keep(db, name, st)
        self._merged(db, name, number)
        return Merged(seen, lambda: self._merge_counts(st)[number - 1])

    def _merge_anew(self, db: str, name: str, delta: DataFrame, key: str, mark_column: str | None) -> dict:
        """Merge rows that lack columns of the table: it is written anew, and keeps its values there."""
        st = self.state(db, name)
        rows = upsert(self.read(db, name, hidden=True), delta, key)
        counts = {r[ORIGIN]: r["count"] for r in rows.groupBy(ORIGIN).count().collect()}
        self.replace(db, name, rows.drop(ORIGIN), list(st.columns), mark_column, st.layout)
        self._keep(db, name, replace(self.state(db, name), hidden=st.hidden))
        return {UPDATED: counts.get(UPDATED, 0), INSERTED: counts.get(INSERTED, 0)}

    def _note_repeated(self, st: StoredTable, key: str) -> bool:
        """Write a bare key for each further stored row that shares it; tells whether there are any.

        A merge gives all rows of a key the same values, so readers only need their number.
        """
        k = quote(key)
        hashes = self._stored(st).where(f"{k} IS NOT NULL").groupBy(F.xxhash64(k).alias("__hash")).count().where("count > 1").select("__hash")
        several = hashes.count()  # few or none as a rule, so the keys themselves are not shuffled
        rows = self.spark.createDataFrame([], StructType(st.changes_schema.fields[:-1]))
        if several:
            side = F.broadcast(hashes) if several <= BROADCAST_KEYS else hashes
            held = self._stored(st).select(k).join(side, F.xxhash64(k) == F.col("__hash"), "left_semi").groupBy(k).count()
            further = held.where("count > 1").withColumn("__copy", F.explode(F.expr("sequence(2, count)"))).select(k)
            rows = rows.unionByName(further, allowMissingColumns=True)
        rows.write.mode("overwrite").parquet(f"{st.changes}/{MERGE}=0")
        return several > 0

    def _merged(self, db: str, name: str, number: int) -> None:
        """Tell the catalog of a merge."""
        with self._lock:
            if self._records[(db, name)] == _SHOWN.get((self.spark.sparkContext.applicationId, db, name)):
                if number == 1:
                    self._show_changes(db, name)
                    self._show_columns(db, name)
                else:
                    self._add_merges(db, name, [number])

    def drop(self, db: str, name: str) -> None:
        with self._lock:
            if self.exists(db, name):
                self._remove_files(self._tables.pop((db, name)))
                self.workspace.remove_made(self._records.pop((db, name)))
            self._make_way(db, name)
            self._make_way(f"{db}_data", name)
            self._make_way(f"{db}_changes", name)
