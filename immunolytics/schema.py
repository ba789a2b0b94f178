"""Schemas and constraints of the twelve registry tables, kept as data.

Raw schemas describe the extracts as they arrive; stored schemas describe the
validated tables the load job writes. The constraint lists drive the quality
checks, so a rule is declared once and every check reads it from here.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DateType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Parents first: the order in which a load writes the tables.
TABLES = (
    "manufacturer", "vaccine", "vaccstation", "batch", "transportlog", "employee",
    "vaccinationshift", "vaccination", "patient", "vaccinated", "symptom", "diagnosis",
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "manufacturer": _struct(("id", S), ("phone", S), ("vaccine", S), ("country", S)),
    "vaccine": _struct(("id", S), ("name", S), ("doses", I), ("tempmin", I), ("tempmax", I)),
    "vaccstation": _struct(("name", S), ("address", S), ("phone", S)),
    "batch": _struct(("batchid", S), ("amount", I), ("type", S), ("manufacturer", S),
                     ("manufdate", D), ("expiration", D), ("station", S)),
    "transportlog": _struct(("logid", L), ("batchid", S), ("arrival", S), ("departure", S),
                            ("datearr", D), ("datedep", D)),
    "employee": _struct(("ssno", S), ("name", S), ("dob", D), ("phone", S), ("role", S),
                        ("status", I), ("vaccstation", S)),
    "vaccinationshift": _struct(("station", S), ("weekday", S), ("worker", S)),
    "vaccination": _struct(("date", D), ("station", S), ("batchid", S)),
    "patient": _struct(("ssno", S), ("name", S), ("dob", D), ("gender", S)),
    "vaccinated": _struct(("date", D), ("station", S), ("ssno", S), ("entered_at", TS)),
    "symptom": _struct(("name", S), ("criticality", I)),
    "diagnosis": _struct(("ssno", S), ("symptom", S), ("date", S), ("entered_at", TS)),
}

# The stored tables differ from the raw ones in two places: the vaccine storage
# range is packed into one text column, and diagnosis dates are real dates.
STORED_SCHEMAS: dict[str, T.StructType] = {
    **RAW_SCHEMAS,
    "vaccine": _struct(("id", S), ("name", S), ("doses", I), ("criticaltemp", S)),
    "diagnosis": _struct(("ssno", S), ("symptom", S), ("date", D)),
}

PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "manufacturer": ("id",),
    "vaccine": ("id",),
    "vaccstation": ("name",),
    "batch": ("batchid",),
    "transportlog": ("logid",),
    "employee": ("ssno",),
    "vaccinationshift": ("weekday", "worker"),
    "vaccination": ("date", "station"),
    "patient": ("ssno",),
    "vaccinated": ("date", "ssno"),
    "symptom": ("name",),
    "diagnosis": ("ssno", "symptom", "date"),
}

# Columns that must hold a value besides the key columns. The vaccine storage
# range is required; before packing it is the pair tempmin, tempmax.
REQUIRED: dict[str, tuple[str, ...]] = {
    "manufacturer": ("phone", "vaccine", "country"),
    "vaccine": ("name", "doses", "tempmin", "tempmax"),
    "vaccstation": ("address", "phone"),
    "batch": ("amount", "type", "manufacturer", "manufdate", "expiration"),
    "transportlog": ("datearr", "datedep"),
    "employee": ("name", "dob", "phone", "role"),
    "vaccinationshift": (),
    "vaccination": (),
    "patient": ("name", "dob"),
    "vaccinated": (),
    "symptom": (),
    "diagnosis": (),
}

UNIQUE: dict[str, tuple[str, ...]] = {"vaccstation": ("phone",)}

# (child table, child column, parent table, parent column)
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("batch", "type", "vaccine", "id"),
    ("batch", "manufacturer", "manufacturer", "id"),
    ("batch", "station", "vaccstation", "name"),
    ("transportlog", "batchid", "batch", "batchid"),
    ("transportlog", "arrival", "vaccstation", "name"),
    ("transportlog", "departure", "vaccstation", "name"),
    ("employee", "vaccstation", "vaccstation", "name"),
    ("vaccinationshift", "station", "vaccstation", "name"),
    ("vaccinationshift", "worker", "employee", "ssno"),
    ("vaccination", "station", "vaccstation", "name"),
    ("vaccination", "batchid", "batch", "batchid"),
    ("vaccinated", "station", "vaccstation", "name"),
    ("vaccinated", "ssno", "patient", "ssno"),
    ("diagnosis", "ssno", "patient", "ssno"),
    ("diagnosis", "symptom", "symptom", "name"),
)

WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday")

# Allowed values: (table, column, allowed values). NULL always passes.
DOMAINS: tuple[tuple[str, str, tuple], ...] = (
    ("employee", "status", (0, 1)),
    ("vaccinationshift", "weekday", WEEKDAYS),
    ("patient", "gender", ("M", "F")),
    ("symptom", "criticality", (0, 1)),
)

# Declared maximum text lengths in characters, per table and column.
MAX_LENGTHS: dict[str, dict[str, int]] = {
    "manufacturer": {"id": 10, "phone": 20, "vaccine": 10, "country": 30},
    "vaccine": {"id": 10, "name": 100},
    "vaccstation": {"name": 30, "address": 100, "phone": 20},
    "batch": {"batchid": 10, "type": 100, "manufacturer": 10, "station": 30},
    "transportlog": {"batchid": 10, "arrival": 30, "departure": 30},
    "employee": {"ssno": 15, "name": 50, "phone": 20, "role": 15, "vaccstation": 30},
    "vaccinationshift": {"station": 30, "weekday": 30, "worker": 15},
    "vaccination": {"station": 30, "batchid": 10},
    "patient": {"ssno": 15, "name": 50, "gender": 1},
    "vaccinated": {"station": 30, "ssno": 15},
    "symptom": {"name": 50},
    "diagnosis": {"ssno": 15, "symptom": 30, "date": 50},
}

# Workbook sheet per table and the header renames its columns need. Headers
# are trimmed and compared case-insensitively before the renames apply.
SHEETS: dict[str, tuple[str, dict[str, str]]] = {
    "manufacturer": ("Manufacturer", {}),
    "vaccine": ("VaccineType", {}),
    "vaccstation": ("VaccinationStations", {}),
    "batch": ("VaccineBatch", {"location": "station"}),
    "transportlog": ("Transportation log", {}),
    "employee": ("StaffMembers", {"social security number": "ssno", "date of birth": "dob",
                                  "vaccination status": "status", "hospital": "vaccstation"}),
    "vaccinationshift": ("Shifts", {}),
    "vaccination": ("Vaccinations", {"location": "station"}),
    "patient": ("Patients", {"date of birth": "dob"}),
    "vaccinated": ("VaccinePatients", {"location": "station", "patientssno": "ssno"}),
    "symptom": ("Symptoms", {}),
    "diagnosis": ("Diagnosis", {"patient": "ssno"}),
}
