"""Small tables of awkward rows. All of it, the corrupted text too, is made up for the tests."""

import csv
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from routeloom.sources.tables import TABLE_SCHEMAS
from tests.support import make_airport, make_route

HUGE_ID = 2**63 - 1

AIRPORT_LINES = (
    r'''1,"Alpha","A-town","Xland","AAA","XAAA",0,0,10,0,"U","Etc/UTC","airport","test"
2,"Beta ""East"", Intl","B-town","Xland",\N,"XBBB",0,90,high,6,"U",\N,"airport","test"
3,"Alpha","São C","NA","CCC","XCCC",90,0,-5,0,"U",\N,"airport","test"
4,"Delta","","Yland","DDD","XDDD",0,180,0,5.5,"U",\N,"airport","test"
\N,"No id","E","Yland",\N,\N,1,1,0,0,"U",\N,"airport","test"
6,"","F","Yland",\N,\N,1,1,0,0,"U",\N,"airport","test"
7,"Bad lat","G","Yland",\N,\N,7F,1,0,0,"U",\N,"airport","test"'''.splitlines()
)

ROUTE_LINES = r"""ZA,10,AAA,1,BBB,2,,0,320
ZA,10,AAA,1,BBB,2,Y,0,320
ZB,\N,AAA,1,DDD,4,,1,320 738
NA,12,CCC,3,AAA,1,,two,
,13,BBB,2.9,BBB,2,,,CR2
ZB,11,AAA,\N,BBB,2,,0,320
ZB,11,AAA,1,BBB,abc,,0,320
ZC,14,GGG,7,AAA,1,,0,320
ZC,14,AAA,1,ZZZ,99,,0,320
ZD,15,FFF,6,ZZZ,99,,0,320""".splitlines()

_EDGE_CASE_AIRPORT_LINES = [
    '9007199254740993," \\ back\tslash \\",#hash,xland ,TWO,EEE, 1.5e1 ,.5,5.',
    "+0012,🛫 Ünï,null,Yland,TWO,AAA ,-95,400,1e999",
    "12.7,Twelve again,,Yland,DUP,DUP,2,2",
    "pending,,Nameless",
]
_EDGE_CASE_ROUTE_LINES = [
    "za ,1e2,EEE,9007199254740993,DUP,012,y,-1, 320  320 ",
    "ZA,x,EEE,9007199254740992,DUP,12e0, Y,1.9",
    "ZE,1,TWO,,DUP,inf,Y,0,a",
    "ZE,1,XBBB,99999999999999999999,EEE,１２,Y",
    'ZE,1,DDD,4,CCC,3,Y,1e30,"a, b"',
    "ZE",
]


def _parse_csv_lines(lines: list[str], num_columns: int) -> list[list]:
    return [
        fields + [None] * (num_columns - len(fields)) for fields in csv.reader(lines)
    ]


def _build_feed_lines() -> list[tuple]:
    airports = (AIRPORT_LINES + _EDGE_CASE_AIRPORT_LINES + ["", " \t"]) * 8
    routes = (ROUTE_LINES + _EDGE_CASE_ROUTE_LINES) * 7
    daily_feeds = [
        (["<html>Not found</html>"], []),
        (airports, routes),
        (airports + ['8,"open,quote'], routes[:99]),
        (airports + ["abc,Named,,,,,7F,1"], routes + ["ZA,1,A,1,B,2,,0,320,"]),
        (airports + ["abc,Named,,,,,7F,1"], routes),
        (airports, ["ZA,1,A,101,B,102,,0,320"] * 100),
        (airports, [" " * 20] * 100),
        (airports + ['8,"a"b,c', '9,a"b,"",""""'], routes),
        (airports + ['9,a"b,"","""",,,1,1'], routes + ["ZA,1,A,9,B,9"]),
    ]
    lines = (
        (date(2024, 2, 25) + timedelta(day_offset), feed, line)
        for day_offset, files in enumerate(daily_feeds)
        for feed, file_lines in zip(("airports", "routes"), files)
        for line in file_lines
    )
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def at(day: int, hour: float = 0, microseconds: int = 0) -> datetime:
    """Return a UTC timestamp in March 2024."""
    return datetime(2024, 3, day, tzinfo=UTC) + timedelta(
        hours=hour, microseconds=microseconds
    )


def make_update(
    update_id: int, changed_at: datetime, received_at: datetime, row: tuple
) -> tuple:
    return update_id, changed_at, received_at, False, *row


def make_deletion(
    update_id: int, changed_at: datetime, received_at: datetime, airport_id: int
) -> tuple:
    return update_id, changed_at, received_at, True, airport_id, *[None] * 8


STAGED_AIRPORTS = [
    (1, "Hub", "", "Xland", "NA", "\\N", 10.0, 10.0, None),
    (1, "Hub", "", "Xland", "NA", "\\N", 10.0, 10.0, None),
    (2, ' "Quoted", back\\slash\\ ', None, "Xland", None, "null", 10.0, 10.005, -0.5),
    (2, "Hub", "B", "xland ", None, None, 11.0, 12.0, 1e-7),
    (3, "🛫" * 45, "#", None, '"', '""', -10.0, -170.0, 1e22),
    (4, "\uffee" + "long " * 8000, "\t", "", ",", " ", 95.0, 400.0, 0.0),
    make_airport(5, 0, 0),
    make_airport(6, 0.001, 179.999, country="Yland"),
    make_airport(7, 0.001, -179.999, country="Yland"),
    make_airport(8, 90, 0, name="Pole"),
    make_airport(9, 90, 135, name="Pole"),
    make_airport(-3, -60, 10),
    make_airport(HUGE_ID, 10, 10, country="Yland"),
]

STAGED_ROUTES = [
    *[make_route(1, 2, equipment="320 738")] * 3,
    make_route(2, 1, "za", 1, " 738  738 "),
    make_route(1, 3, "ZB", equipment=""),
    make_route(3, 1, "ZB", -1, " "),
    make_route(2, 3, "", equipment="a\tb A"),
    make_route(3, 4, "Unknown"),
    make_route(4, 1, "NA"),
    make_route(1, 1, "ZB"),
    make_route(2, 2, "ZB"),
    make_route(6, 7, "🛫"),
    make_route(7, 6, "\uffee"),
    make_route(-3, 1),
    make_route(5, -3),
    make_route(HUGE_ID, 1),
    make_route(1, 404),
    make_route(404, 404),
    make_route(404, 405, "ZB"),
    make_route(405, 2),
]

ROUTE_SNAPSHOTS = [
    (1, at(1), at(1, 1), *make_route(1, 2)),
    (1, at(1), at(1, 1), *make_route(1, 2)),
    (2, at(1), at(1, 1, 1), *make_route(1, 3, "ZB")),
    (3, at(1, 23.9), at(5), *make_route(404, 1)),
    (4, at(2), at(2, 0, -1), *make_route(1, 2, equipment="")),
    (5, at(2), at(2, 0.5), *make_route(1, 2)),
    (6, at(2), at(2, 0.5), *make_route(404, 1, stops=1)),
    (7, at(4), at(4), *make_route(1, 2)),
    (8, at(4), at(4), *make_route(1, 2, equipment="")),
    (9, at(4), at(4), *make_route(1, 3, "ZB")),
    (10, at(4), at(4), *make_route(405, 404, "za")),
    (11, at(5), at(5), *make_route(1, 3, "ZB")),
    (12, at(5), at(5), *make_route(404, 6, "")),
]

AIRPORT_UPDATES = [
    make_update(1, at(2), at(2), make_airport(1, 20, 20, "Moved")),
    make_update(1, at(2), at(2), make_airport(1, 20, 20, "Moved")),
    make_update(2, at(1, 12), at(3), make_airport(1, 30, 30, "Late and older")),
    make_update(3, at(3), at(3), make_airport(1, 20, 20, "Moved")),
    make_update(5, at(2, 0, 1), at(2), make_airport(2, name="Second of the instant")),
    make_update(4, at(2, 0, 1), at(4), make_airport(2, name="First of the instant")),
    make_update(6, at(3), at(3), (2, None, None, None, None, None, 1.0, 1.0, None)),
    make_deletion(7, at(3), at(3), 3),
    make_update(8, at(2), at(4), make_airport(3, name="Must not revive")),
    make_deletion(9, at(2), at(2), 999),
    make_update(10, at(2), at(2), make_airport(404)),
    make_deletion(11, at(2, 0.1), at(3), 404),
    make_deletion(12, at(2, 0.2), at(3), 404),
    make_update(13, at(4, 12), at(4, 23.9), make_airport(404)),
]

TABLES = {
    "feed_lines": _build_feed_lines(),
    "raw_airports": _parse_csv_lines(
        AIRPORT_LINES + _EDGE_CASE_AIRPORT_LINES + [",,,,,,,,,,,,,"] * 100, 14
    )
    + [[None] * 14],
    "raw_routes": _parse_csv_lines((ROUTE_LINES + _EDGE_CASE_ROUTE_LINES) * 7, 9)
    + [[None] * 9],
    "staged_airports": STAGED_AIRPORTS,
    "staged_routes": STAGED_ROUTES,
    "route_snapshots": ROUTE_SNAPSHOTS,
    "airport_updates": AIRPORT_UPDATES,
}


def write_rows(path: Path, table_name: str, rows: list) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    schema = to_arrow_schema(TABLE_SCHEMAS[table_name])
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_folder(folder: Path, **tables: list) -> str:
    """Write all tables to a data folder and return its path. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        write_rows(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)
