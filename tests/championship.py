"""A small championship as raw batch folders, for loader and stream tests.

Every name, team and number here is made up for the tests. Races 1 and 2
are in 2020 and race 3 in 2021; drivers 1 and 2 drive for Alder, 3 and 4
for Birch. Batch A holds the history, B a new season, C a late correction.
"""

import json
import os

A, B, C = "2021-03-21", "2021-03-28", "2021-04-18"
DRIVERS = {1: ("Ann", "Alpha"), 2: ("Ben", "Beta"), 3: ("Cy", "van Dorn"), 4: ("Di", "Delta")}
TEAM_OF = {1: 1, 2: 1, 3: 2, 4: 2}


def result(rid, race, driver, pos, pts):
    return {"resultId": rid, "raceId": race, "driverId": driver, "constructorId": TEAM_OF[driver],
            "number": driver, "grid": driver, "position": pos,
            "positionText": str(pos) if pos else "R", "positionOrder": pos or 20,
            "points": pts, "laps": 50, "time": "\\N", "milliseconds": None, "fastestLap": None,
            "rank": None, "fastestLapTime": "\\N", "fastestLapSpeed": "\\N", "statusId": "1"}


RESULTS = {
    A: [result(1, 1, 1, 1, 10), result(2, 1, 2, 2, 5), result(3, 1, 3, 3, 4.5),
        result(4, 1, 4, None, 0), result(5, 2, 4, 1, 10), result(6, 2, 2, 2, 5),
        result(7, 2, 1, 11, 0), result(8, 2, 1, 4, 3), result(1, 1, 1, 1, 10)],
    B: [result(9, 3, 3, 1, 10)],
    C: [result(3, 1, 3, 11, 0)],
}


def write_batch(root, file_date, results):
    base = os.path.join(root, file_date)
    os.makedirs(os.path.join(base, "lap_times"))
    os.makedirs(os.path.join(base, "qualifying"))
    with open(os.path.join(base, "circuits.csv"), "w") as f:
        f.write("circuitId,circuitRef,name,location,country,lat,lng,alt,url\n")
        f.write('1,north,North Ring,Nordby,Norland,1.5,2.5,,http://c/1\n')
        f.write('2,south,"South, Park",Sudby,Sudland,3.5,4.5,100,http://c/2\n')
    with open(os.path.join(base, "races.csv"), "w") as f:
        f.write("raceId,year,round,circuitId,name,date,time,url\n")
        f.write("1,2020,1,1,North Grand Prix,2020-05-01,14:10:00,http://r/1\n")
        f.write("2,2020,2,2,South Grand Prix,2020-06-01,TBC,http://r/2\n")
        f.write("3,2021,1,1,North Grand Prix,2021-05-01,\\N,http://r/3\n")
    with open(os.path.join(base, "constructors.json"), "w") as f:
        for cid, name in ((1, "Alder"), (2, "Birch")):
            f.write(json.dumps({"constructorId": cid, "constructorRef": name.lower(),
                                "name": name, "nationality": "Made", "url": "http://t"}) + "\n")
    with open(os.path.join(base, "drivers.json"), "w") as f:
        for did, (fore, sur) in DRIVERS.items():
            f.write(json.dumps({"driverId": did, "driverRef": sur.lower(), "number": did,
                                "code": sur[:3].upper(), "name": {"forename": fore, "surname": sur},
                                "dob": f"199{did}-01-0{did}", "nationality": "Made",
                                "url": "http://d"}) + "\n")
    with open(os.path.join(base, "results.json"), "w") as f:
        for row in results:
            f.write(json.dumps(row) + "\n")
    with open(os.path.join(base, "pit_stops.json"), "w") as f:
        json.dump([{"raceId": 1, "driverId": 1, "stop": 1, "lap": 10, "time": "14:30:00",
                    "duration": "22.5", "milliseconds": 22500}], f, indent=2)
    with open(os.path.join(base, "lap_times", "part-0.csv"), "w") as f:
        f.write("1,1,1,1,1:30.000, 90000\n1,2,1,2,1:31.000,\\N\n")
    with open(os.path.join(base, "qualifying", "q-0.json"), "w") as f:
        json.dump([{"qualifyId": 1, "raceId": 1, "driverId": 1, "constructorId": 1, "number": 1,
                    "position": 1, "q1": "1:26.572", "q2": "\\N", "q3": ""}], f, indent=2)
