"""A hand-sized registry whose answers are worked out by hand.

All people, places and codes are made up for the tests. Columns the analyses
do not read are filled with valid constants.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from immunolytics.registry import Registry
from immunolytics.schema import RAW_SCHEMAS

D = dt.date.fromisoformat
T = dt.datetime.fromisoformat


def hand_tables() -> dict[str, list[tuple]]:
    return {
        "manufacturer": [("M1", "555-90", "V01", "Finland")],
        "vaccine": [("V01", "Alpha", 2, -25, -15), ("V02", "Beta", 2, -80, -60), ("V03", "Gamma", 1, 2, 8)],
        "vaccstation": [("North", "1 Oak St HELSINKI", "555-01"), ("South", "2 Elm St ESPOO", "555-02"),
                        ("East", "3 Ash St Helsinki", "555-03")],
        "batch": [("B1", 10, "V01", "M1", D("2021-01-01"), D("2022-01-01"), "North"),
                  ("B2", 20, "V02", "M1", D("2021-01-01"), D("2022-01-01"), "South"),
                  ("B3", 10, "V01", "M1", D("2021-01-01"), D("2022-01-01"), "North"),
                  ("B4", 5, "V03", "M1", D("2021-01-01"), D("2022-01-01"), "East")],
        "transportlog": [(0, "B1", "North", "South", D("2021-05-02"), D("2021-05-01")),
                         (1, "B2", "South", "North", D("2021-05-08"), D("2021-05-07")),
                         (2, "B2", "East", "South", D("2021-05-04"), D("2021-05-03")),
                         (3, "B3", "North", "South", D("2021-05-03"), D("2021-05-02"))],
        "employee": [("E1", "Ada", D("1980-01-01"), "555-11", "nurse", 1, "North"),
                     ("E2", "Bo", D("1980-01-01"), "555-12", "doctor", 1, "North"),
                     ("E3", "Cy", D("1980-01-01"), "555-13", "doctor", 0, "South"),
                     ("E4", "Di", D("1980-01-01"), "555-14", "doctor", 1, "East")],
        "vaccinationshift": [("North", "Monday", "E1"), ("South", "Tuesday", "E1"), ("North", "Wednesday", "E2"),
                             ("South", "Monday", "E3"), ("East", "Wednesday", "E4")],
        "vaccination": [(D("2021-05-10"), "North", "B1"), (D("2021-05-11"), "South", "B2"),
                        (D("2021-05-12"), "North", "B3")],
        "patient": [("P1", "Eli", D("2012-05-29"), "F"), ("P2", "Fen", D("2012-05-28"), "M"),
                    ("P3", "Gil", D("2000-02-29"), "F"), ("P4", "Hal", D("1970-01-01"), "M"),
                    ("P5", "Ira", D("1962-05-28"), "F"), ("P6", "Jo", D("1990-06-15"), "M")],
        "vaccinated": [(D("2021-05-10"), "North", "P2", T("2021-05-10 09:00:00")),
                       (D("2021-05-10"), "North", "P3", T("2021-05-10 09:10:00")),
                       (D("2021-05-11"), "South", "P3", T("2021-05-11 09:00:00")),
                       (D("2021-05-10"), "North", "P4", T("2021-05-10 09:20:00")),
                       (D("2021-05-11"), "South", "P4", T("2021-05-11 09:10:00")),
                       (D("2021-05-12"), "North", "P4", T("2021-05-12 09:00:00")),
                       (D("2021-05-12"), "North", "P5", T("2021-05-12 09:10:00"))],
        "symptom": [("fever", 0), ("rash", 0), ("shock", 1), ("cough", 0)],
        "diagnosis": [("P1", "rash", "2021-05-11", T("2021-05-11 12:00:00")),
                      ("P2", "fever", "2021-05-10 00:00:00", T("2021-05-10 12:00:00")),
                      ("P3", "fever", "2021-05-12", T("2021-05-12 12:00:00")),
                      ("P3", "shock", "2021-05-09", T("2021-05-09 12:00:00")),
                      ("P4", "fever", "2021-05-11", T("2021-05-11 12:00:00")),
                      ("P4", "shock", "2021-05-13", T("2021-05-13 12:00:00")),
                      ("P5", "fever", "2021-02-29", T("2021-05-13 12:00:00")),
                      ("P5", "rash", "44237", T("2021-05-13 12:00:00"))],
    }


def registry(spark: SparkSession, tables: dict[str, list[tuple]] | None = None) -> Registry:
    rows = tables or hand_tables()
    return Registry(spark, {t: spark.createDataFrame(r, RAW_SCHEMAS[t]) for t, r in rows.items()})
