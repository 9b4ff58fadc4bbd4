"""Small, random synthetic test tables that satisfy only their key and NOT NULL constraints.

Values have low cardinality, so ties, duplicates, overlaps, orphan records and constraint violations are common. The
data is also skewed: one id of each kind accounts for about a third of the rows.
"""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tests.support import write_tables

# The seven date formats used by the feeds, as strftime patterns.
DATE_FORMATS = (
    "%Y-%m-%d",
    "%m/%d/%Y",
    "%d-%m-%Y",
    "%d/%m/%Y",
    "%Y/%m/%d",
    "%b %d, %Y",
    "%d %B %Y",
)
INVALID_DATES = (
    None,
    "",
    "N/A",
    "00/00/0000",
    "02/30/2023",
    "4/5/23",
    "15 Apr 2023",
    "2023-04-15 10:00:00",
    "0000-01-01",
)
# Each period spans a boundary date on which some report's date range starts, ends or splits.
PEAK_PERIOD_STARTS = (
    date(2020, 12, 20),
    date(2021, 12, 15),
    date(2023, 5, 1),
    date(2023, 12, 1),
    date(2024, 5, 1),
)
DEPARTMENT_NAMES = (
    "Emergency North",
    "Intensive Care",
    "Heart Centre",
    "Heart Centre",
    "heart centre",
    "Zürich Wing",
    "",
)
CODES = (
    "I10",
    "I10",
    "i10",
    " I10\t",
    "J18.9",
    "j18.9",
    "E11.9",
    "S72.001",
    "I509",
    "",
    "K35.80      ",
    "Ä11",
)
NAMES = (
    "Ann",
    "ANN",
    "Ann ",
    "Bo",
    "Çelik",
    "Dee",
    "Eli",
    "Flo",
    "O'Neil, Jr.",
    'Max "M"',
    "",
    "N" * 51,
)


class EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.stay_ids = self.random.sample(range(-40, 900), 500)

    def pick(self, *options):
        return self.random.choice(options)

    def mostly(self, default, *edge_cases):
        return default if self.random.random() < 0.9 else self.pick(*edge_cases)

    def number(self, upper_bound: int) -> int:
        return 1 if self.random.random() < 1 / 3 else self.random.randrange(upper_bound)

    def day(self) -> date:
        return self.pick(*PEAK_PERIOD_STARTS) + timedelta(
            days=self.random.randrange(75)
        )

    def moment(self) -> datetime:
        return datetime(2023, 12, 30) + timedelta(hours=12 * self.random.randrange(9))

    def source_id(self, prefix: str, number: int) -> str | None:
        clean_id = f"{prefix}{number}"
        return self.mostly(
            clean_id, None, "", " ", f" {clean_id}", f"{clean_id}\xa0", clean_id.lower()
        )

    def written(self, day: date) -> str | None:
        text = day.strftime(self.pick(*DATE_FORMATS))
        return self.mostly(
            self.mostly(text, f"\t{text} ", text.upper(), text.replace(" ", "  ")),
            *INVALID_DATES,
        )

    def stay_id(self) -> int:
        return self.mostly(self.stay_ids[self.number(len(self.stay_ids))], 5000, 5001)

    def contact(self) -> dict:
        return {
            "phone": self.mostly(
                self.pick("555-0100", " 555-0101", None, ""), "5" * 21
            ),
            "email": self.pick("a@example.org", "A@example.org", None, ""),
            "address": self.pick(
                "1 Main St", "2 Side St\nFlat 3", "C:\\temp\\", None, " "
            ),
            "zip_code": self.mostly("00501", "0" * 11, None),
            "insurance_provider": self.pick("Acme", "ACME", "Acme ", "", None),
            "insurance_id": self.pick(
                f"INS{self.random.randrange(40)}",
                " INS1",
                "nan",
                "None",
                "N/A",
                "",
                None,
            ),
        }

    def patient_record(self) -> dict:
        birth_date = self.mostly(
            date(1950 + self.random.randrange(4), 6, 30),
            date(1899, 12, 31),
            date(2024, 7, 1),
        )
        return self.contact() | {
            "patient_id": self.source_id("P", self.random.randrange(150)),
            "first_name": self.mostly(self.pick(*NAMES), None),
            "last_name": self.pick(*NAMES[:5]),
            "date_of_birth": self.written(birth_date),
            "gender": self.mostly(
                self.pick("M", " female", "Non-Binary"), "Unknown", "", None
            ),
            "blood_type": self.pick("A+", " O- ", "a+", None),
        }

    def admission_record(self) -> dict:
        admission_date = self.day()
        discharge_date = self.mostly(
            admission_date + timedelta(days=self.random.randrange(-2, 12)),
            date(2199, 1, 1),
        )
        return {
            "admission_id": self.source_id("A", self.number(300)),
            "patient_id": self.source_id("P", self.number(160)),
            "doctor_id": self.source_id("D", self.number(14)),
            "department": self.pick(
                *DEPARTMENT_NAMES, " Intensive Care ", "Nowhere", None
            ),
            "admission_date": self.written(admission_date),
            "discharge_date": self.written(discharge_date),
            "admission_type": self.pick(
                "Emergency", " Urgent", "urgent", "Walk-in", None
            ),
            "discharge_disposition": self.pick("Home", "SNF\t", "home", "", None),
            "primary_diagnosis_code": self.mostly(self.pick(*CODES), None),
            "readmission_flag": self.pick("YES", " t", "1", "1.0", "no", "", None),
            "days_to_readmission": self.pick(
                "12", "7.9", "1e2", "-0.5", "-1", "1d", "32768", "1e30", "", None
            ),
        }

    def lab_record(self) -> dict:
        numeric_strings = (
            "3.5",
            "5.0004",
            "3.4995",
            " .5",
            "5.",
            "-1.0005",
            "1e1",
            "9999999.9995",
            "1e999",
        )
        return {
            "admission_id": self.source_id("A", self.number(320)),
            "test_name": self.mostly(self.pick("Sodium", "sodium"), None, "T" * 101),
            "test_date": self.written(self.day()),
            "result_value": self.pick(
                *numeric_strings, ">999", "nan", "5f", "1,250", "", None
            ),
            "result_unit": self.mostly("µg/L", None, "u" * 31),
            "reference_range": self.mostly(
                self.pick("3.5 - 5.0", "3.5 to 5", "ref -2-2 mEq", "<5"),
                "5 - 3",
                "1.2.3-4",
                "1.0004-1.0001",
                None,
            ),
        }

    def staged(self, make_record, count: int) -> list[dict]:
        raw_ids = self.random.sample(range(-10, 5 * count), count)
        return [
            make_record()
            | {"raw_id": raw_id, "load_timestamp": self.mostly(self.moment(), None)}
            for raw_id in raw_ids
        ]

    def file_text(self, feed: str, make_record) -> str:
        records = [make_record() for _ in range(self.random.randrange(25))]
        columns = [column for column in make_record() if self.random.random() < 0.97]
        self.random.shuffle(columns)
        header = [
            self.mostly(column, column.upper(), f" {column}\t") for column in columns
        ] + ["extra"]
        rows = [[record[column] for column in columns] + [1.5] for record in records]
        if feed == "lab_results":
            return json.dumps(
                [dict(zip(header, row)) for row in rows], indent=self.pick(None, 2)
            )
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=self.pick("\n", "\r\n", "\n\n")).writerows(
            [header, *rows]
        )
        return self.pick("", "\N{ZERO WIDTH NO-BREAK SPACE}") + buffer.getvalue()

    def feed_files(self) -> list[dict]:
        factories = {
            "patients": self.patient_record,
            "admissions": self.admission_record,
            "lab_results": self.lab_record,
        }
        files = [
            {
                "feed": feed,
                "file_name": f"site{self.number(5)}/{feed}",
                "content": content,
            }
            for feed, make_record in factories.items()
            for content in [
                *(self.file_text(feed, make_record) for _ in range(12)),
                None,
                "",
                "Export stopped\n",
                '[{"a":',
            ]
        ]
        files += self.random.sample(files, 12)
        files.append(
            {"feed": "Patients", "file_name": "stray", "content": "patient_id\n1"}
        )
        file_ids = self.random.sample(range(-5, 500), len(files))
        return [
            file | {"file_id": file_id, "received_at": self.moment()}
            for file, file_id in zip(files, file_ids)
        ]

    def department(self, name: str) -> dict:
        department_type = self.pick("ICU", "General", "icu")
        return {
            "department_name": name,
            "department_type": department_type,
            "total_beds": self.pick(0, 10, 20),
        }

    def doctor(self, number: int) -> dict:
        return {
            "source_doctor_id": self.source_id("D", self.mostly(number, 1)),
            "first_name": self.pick(*NAMES),
            "department_id": self.random.randrange(1, 9),
            "years_experience": self.pick(-1, 0, 5),
            "email": self.mostly(f"{number}@example.org", ""),
            "is_active": self.pick(True, False),
        }

    def patient(self) -> dict:
        birth_date = date(
            self.pick(1899, 1959, 1974, 1989, 2006, 2024), 6, 30
        ) + timedelta(days=self.pick(0, 1))
        return self.contact() | {
            "source_patient_id": self.source_id("P", self.number(70)),
            "first_name": self.pick(*NAMES),
            "last_name": self.pick(*NAMES),
            "date_of_birth": birth_date,
            "gender": self.mostly("F", "female", ""),
            "blood_type": self.pick("AB-", "Unknown", None),
            "updated_at": self.moment(),
        }

    def admission(self, admission_id: int) -> dict:
        admission_date = self.day()
        return {
            "admission_id": admission_id,
            "source_admission_id": self.source_id("A", self.random.randrange(250, 900)),
            "patient_id": self.number(131),
            "doctor_id": self.number(12),
            "department_id": self.number(7),
            "admission_date": admission_date,
            "discharge_date": self.mostly(
                admission_date
                + timedelta(days=self.pick(-40, -3, 0, 0, 1, 2, 5, 8, 45)),
                None,
            ),
            "admission_type": self.pick("Emergency", "Elective", "emergency", ""),
            "discharge_disposition": self.pick("Home", "home", None),
            "primary_diagnosis_code": self.pick(*CODES),
            "readmission_flag": self.pick(True, False, False),
            "days_to_readmission": self.pick(None, None, 0, -1, 12),
            "created_at": self.moment(),
        }

    def lab_result(self) -> dict:
        return {
            "admission_id": self.stay_id(),
            "test_name": self.pick(
                "Sodium", "sodium", "Sodium ", f"Rare {self.random.randrange(90)}"
            ),
            "result_value": self.mostly(
                Decimal(self.random.randrange(-3000, 3000)) / 1000, None
            ),
            "reference_min": self.pick(Decimal(1), Decimal(3), None),
            "reference_max": self.pick(Decimal(2), None),
            "is_abnormal": self.pick(True, False, False),
        }

    def run(self) -> dict:
        return {
            "run_timestamp": self.moment(),
            "run_stage": self.mostly("FULL", "full"),
            "source_file": self.mostly("a.csv", None, "f" * 256),
            "rows_extracted": self.pick(160, 160, 7, 10**12, 0, -1, None),
            "rows_rejected": self.pick(23, 0, 200, -23, None),
            "status": self.pick("SUCCESS", "SUCCESS", "FAILED", "PARTIAL", "success"),
            "error_message": self.pick(None, "", "lost"),
        }

    def diagnosis(self) -> dict:
        return {
            "diagnosis_id": self.number(400),
            "admission_id": self.mostly(self.stay_id(), None),
            "icd10_code": self.mostly(self.pick(*CODES), None),
            "diagnosis_type": self.pick("Primary", "Comorbidity", "comorbidity", None),
            "severity": self.pick(
                "Mild", "Moderate", "Severe", "Critical", "Life-threatening", None
            ),
            "created_at": self.mostly(datetime(2024, 1, 1), None),
        }

    def medication(self) -> dict:
        return {
            "medication_id": self.number(300),
            "admission_id": self.mostly(self.stay_id(), None),
            "dosage": self.mostly("5 mg", None, "é" * 50, "é" * 51),
            "end_date": self.pick(date(2019, 1, 1), date(2020, 1, 1), None),
            "prescribed_by": self.mostly(self.random.randrange(25), None),
        }


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    generator = EdgeCaseGenerator(seed)
    return write_tables(
        output_dir,
        feed_files=generator.feed_files(),
        patients_raw=generator.staged(generator.patient_record, 300),
        admissions_raw=generator.staged(generator.admission_record, 600),
        lab_results_raw=generator.staged(generator.lab_record, 600),
        departments=[generator.department(name) for name in DEPARTMENT_NAMES],
        doctors=[generator.doctor(number) for number in range(1, 21)],
        patients=[generator.patient() for _ in range(120)],
        admissions=[
            generator.admission(admission_id) for admission_id in generator.stay_ids
        ],
        lab_results=[generator.lab_result() for _ in range(1500)],
        etl_run_log=[generator.run() for _ in range(80)],
        diagnoses=[generator.diagnosis() for _ in range(600)],
        medications=[generator.medication() for _ in range(400)],
    )
