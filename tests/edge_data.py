"""A small invented racing history whose report answers are worked out by hand.

Read with as_of 2020-10-12 12:00:00.  Race 4 is the last day inside the
five-year window, race 6 the first day outside it and race 5 lies in the
future.  Drivers 2 and 3 are namesakes.  Driver 2 has two results in race 1.
Result 9 is a podium by classification order but has no position.  The
quickest stop of race 2 belongs to a car without a result row.
"""

AS_OF = "2020-10-12 12:00:00"

RACES = [
    {"id": 1, "date": "2020-10-11"},
    {"id": 2, "date": "2019-06-01"},
    {"id": 3, "date": "2018-06-01"},
    {"id": 4, "date": "2015-10-14"},
    {"id": 5, "date": "2020-12-13"},
    {"id": 6, "date": "2015-10-13"},
]

DRIVERS = [
    {"id": 1, "driver_ref": "ana_sol", "forename": "Ana", "surname": "Sol"},
    {"id": 2, "driver_ref": "bo_rai", "forename": "Bo", "surname": "Räi"},
    {"id": 3, "driver_ref": "bo_rai_jr", "forename": "Bo", "surname": "Räi"},
    {"id": 4, "driver_ref": "cy_paz", "forename": "Cy", "surname": "Paz"},
]

CONSTRUCTORS = [{"id": 1, "name": "Red"}, {"id": 2, "name": "Blue"}, {"id": 3, "name": "Green"}]

_RESULTS = """
1,1,1,1,1,1,1,25
2,2,1,1,1,2,2,18
3,3,1,2,16,3,3,15
4,4,1,3,15,1,1,12.5
5,5,1,1,0,11,11,1
6,6,1,1,1,1,1,25
7,1,2,2,2,2,2,18
8,1,2,3,2,3,3,15
9,2,2,2,20,,3,0
10,3,3,2,2,10,10,1
11,4,3,2,1,4,4,12
12,5,3,2,2,1,1,25
13,1,4,3,3,,4,0
"""


def _results():
    cols = ["id", "race_id", "driver_id", "constructor_id", "grid", "position", "position_order", "points"]
    out = []
    for line in _RESULTS.strip().splitlines():
        vals = line.split(",")
        row = {}
        for c, v in zip(cols, vals):
            row[c] = None if v == "" else (float(v) if c in ("points", "position") else int(v))
        out.append(row)
    return out


RESULTS = _results()

LAP_TIMES = [
    {"race_id": 1, "driver_id": 1, "lap": 1, "miliseconds": 90000},
    {"race_id": 1, "driver_id": 2, "lap": 1, "miliseconds": 90000},
    {"race_id": 1, "driver_id": 4, "lap": 1, "miliseconds": None},
    {"race_id": 2, "driver_id": 1, "lap": 1, "miliseconds": 86000},
    {"race_id": 2, "driver_id": 2, "lap": 1, "miliseconds": 85000},
    {"race_id": 6, "driver_id": 1, "lap": 1, "miliseconds": 80000},
]

PIT_STOPS = [
    {"race_id": 1, "driver_id": 1, "stop": 1, "miliseconds": 21000},
    {"race_id": 1, "driver_id": 2, "stop": 1, "miliseconds": 20000},
    {"race_id": 1, "driver_id": 4, "stop": 1, "miliseconds": None},
    {"race_id": 2, "driver_id": 1, "stop": 1, "miliseconds": 22000},
    {"race_id": 2, "driver_id": 4, "stop": 1, "miliseconds": 19000},
    {"race_id": 6, "driver_id": 1, "stop": 1, "miliseconds": 22002},
]

TABLES = {
    "races": RACES,
    "drivers": DRIVERS,
    "constructors": CONSTRUCTORS,
    "results": RESULTS,
    "lap_times": LAP_TIMES,
    "pit_stops": PIT_STOPS,
}
