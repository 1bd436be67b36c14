"""Builders for small test datasets. All names, addresses and rides are synthetic."""

import math
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hailstone.sources.schemas import SCHEMAS

# Sentinel for a stage in which a ride has no row, as opposed to a row with a null value.
ABSENT = object()

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE


def to_datetime(timestamp: str | datetime) -> datetime:
    return (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )


def to_arrow_table(rows: list[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(rows, SCHEMAS[table_name]), path)


class Fleet:
    """Builds the ten input tables one client, driver, place or ride at a time."""

    def __init__(self):
        self.rows: dict[str, list[tuple]] = {name: [] for name in SCHEMAS}
        self._last_id = 0

    def client(self, client_id, email=None, firstname=None, surname=None) -> None:
        self.rows["client"].append((client_id, firstname, surname, email))

    def driver(self, driver_id, trained=None) -> None:
        self.rows["driver"].append((driver_id, trained))

    def place(self, name, lon, lat) -> None:
        self.rows["place"].append((name, {"lon": lon, "lat": lat}))

    def ride(
        self,
        requested_at="2014-06-01 12:00",
        *,
        client=1,
        driver=1,
        source="A",
        destination="B",
        pickup=None,
        dropoff=None,
        amount=ABSENT,
        gave=ABSENT,
        got=ABSENT,
    ) -> int:
        """Add a ride and return its ID. Pickup and drop-off times default to ``requested_at``."""
        self._last_id += 1
        values_by_stage = {
            "request": (client, to_datetime(requested_at), source, destination),
            "dispatch": (driver,),
            "pickup": (to_datetime(pickup or requested_at),),
            "dropoff": (to_datetime(dropoff or requested_at),),
            "billed": (
                amount if amount in (None, ABSENT) else round(Decimal(str(amount)), 2),
            ),
            "driverrating": (gave,),
            "clientrating": (got,),
        }
        for stage, values in values_by_stage.items():
            if values[0] is not ABSENT:
                self.rows[stage].append((self._last_id, *values))
        return self._last_id

    def write(self, folder: Path) -> str:
        for name, rows in self.rows.items():
            write_table(folder / f"{name}.parquet", name, rows)
        return str(folder)


def make_edge_case_fleet(seed: int = 7) -> Fleet:
    """Generate rides with data quality issues and coarse timestamps to force ties and boundaries."""
    rng = random.Random(seed)
    fleet = Fleet()
    _add_edge_case_entities(fleet, rng)
    place_names = [name for name, _ in fleet.rows["place"]] + ["nowhere"]

    def maybe_absent(value, probability=0.05):
        return ABSENT if rng.random() < probability else value

    def add_ride(
        start: datetime,
        durations_min: list[float],
        clients: list[int],
        drivers: list[int],
    ) -> None:
        client = rng.choice(clients)
        ratings = [5, 5, 5, 5, 4, 3, 2, 1, 0, None, -1, 10]
        fleet.ride(
            start
            - timedelta(minutes=rng.choice([0, 0, 0.01, 5, 30, 30.001, -5, 3000])),
            client=maybe_absent(client),
            driver=maybe_absent(rng.choice(drivers)),
            source=rng.choice([*place_names, "A", "A", None]),
            destination=rng.choice(place_names if client % 3 else [*place_names, None]),
            pickup=maybe_absent(start),
            dropoff=maybe_absent(start + timedelta(minutes=rng.choice(durations_min))),
            amount=maybe_absent(
                rng.choice([10, 10, 20, 250, 250.01, 500, 0, -10, None])
            ),
            gave=maybe_absent(rng.choice(ratings), 0.02 if client % 2 else 0.4),
            got=maybe_absent(rng.choice(ratings), 0.3),
        )

    for _ in range(900):
        start = datetime(2013, 1, 1) + timedelta(hours=12 * rng.randrange(2300))
        add_ride(
            start,
            [0, 20, 720, 721, -30],
            [1] * 20 + [*range(-2, 45), 2**40],
            list(range(-1, 14)),
        )
    # High-volume days around New Year and both daylight saving transitions.
    for first_day in ("2014-03-06", "2014-10-30", "2014-12-28"):
        for _ in range(130):
            start = to_datetime(first_day) + timedelta(
                minutes=30 * rng.randrange(7 * 48)
            )
            add_ride(
                start,
                [0, 15, 45, 360, 465, 720, -30, -600, 4000],
                [1, 2, 3],
                [1, 20, 21, 22],
            )
    # Duplicate bookings with gaps of up to, and just over, 15 minutes.
    for time in ("23:50", "23:50", "23:50", "23:35", "23:19:59.999999"):
        fleet.ride(f"2014-08-01 {time}", client=4, destination="a", amount=12)
    for rows in list(fleet.rows.values())[3:]:
        rows += rng.sample(rows, 60) + [rows[0]] * 400
        rng.shuffle(rows)
    return fleet


def _add_edge_case_entities(fleet: Fleet, rng: random.Random) -> None:
    texts = [None, "", " Ann ", "Zoë", "～", "\U0001f695", "shared@example.com"]
    for client_id in [*range(-2, 40), 2**40, 1000]:
        fleet.client(client_id, *rng.choices(texts, k=3))
    for driver_id in [*range(-1, 11), 20, 21, 1000]:
        fleet.driver(driver_id, rng.choice([True, False, None]))
    fleet.rows["place"].append(("unmapped", None))
    for name, lon, lat in [
        ("A", 0.0, 0.0),
        ("a", -0.0, 1.0),
        ("A ", 180.0, 0.0),
        ("", 0.0, 0.0),
        ("Café", 179.5, 10.0),
        ("Café", -179.5, 10.0),
        ("～", 20.0, 90.0),
        ("\U0001f695", math.nan, 5.0),
        ("far", 5.0, -math.inf),
        ("half", None, 5.0),
    ]:
        fleet.place(name, lon, lat)
