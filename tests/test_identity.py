"""Patient identity resolution tests. All patients and data entry errors are synthetic."""

import random
import string
from datetime import date, timedelta

import pytest

from tests.support import create_df, rows, write_tables
from wardlake.identity import clusters, matching, queries
from wardlake.schema import PATIENT_FEED, PATIENTS


def make_registration(
    source_id, first_name, last_name, date_of_birth, insurance_id=None
):
    columns = ("patient_id", "first_name", "last_name", "date_of_birth", "insurance_id")
    return dict(
        zip(columns, (source_id, first_name, last_name, date_of_birth, insurance_id))
    )


def test_transitive_matches_across_rules_form_one_cluster(spark):
    records = [
        make_registration("P1", "Zoë", "Lee", "1980-04-15"),
        make_registration("P2", " ZOË", "LEE", "15 April 1980", "INS7"),
        make_registration("P3", "Zoë", "Park", "04/15/1980", "INS7 "),
        make_registration(" P3", None, None, None),
        make_registration("p3", "Zoe", "Lee", "1980-04-15", "N/A"),
        make_registration("", "", "Kim", "1980-04-15", "N/A"),
        make_registration("", "", "Kim", "1980-04-15", "nan"),
    ]
    actual = rows(
        clusters.identity_clusters(create_df(spark, PATIENT_FEED.staged, records))
    )
    assert actual == [
        *[(raw_id, 1, 4, 3) for raw_id in (1, 2, 3, 4)],
        (5, 5, 1, 1),
        (6, 6, 1, 0),
        (7, 7, 1, 0),
    ]


class PersonGenerator:
    def __init__(self):
        self.random = random.Random(0)

    def word(self, length: int, alphabet: str = string.ascii_lowercase) -> str:
        return "".join(self.random.sample(alphabet, length))

    def details(self) -> dict:
        return {
            "gender": self.random.choice("MF"),
            "blood_type": self.random.choice(["A+", "O+", "B-", None]),
            "phone": self.word(10, string.digits),
            "email": f"{self.word(8)}@example.org",
            "address": f"{self.word(7)} Road",
            "insurance_id": self.random.choice([self.word(9), None]),
        }

    def person(self) -> dict:
        date_of_birth = date(1930, 1, 1) + timedelta(days=self.random.randrange(25_000))
        return {
            "first_name": self.word(6),
            "last_name": self.word(8),
            "date_of_birth": date_of_birth,
        } | self.details()

    def with_slip(self, person: dict) -> dict:
        column = self.random.choice(["first_name", "last_name", "date_of_birth"])
        value = person[column]
        index = self.random.randrange(5)
        if column == "date_of_birth":
            if value.day <= 12 and value.day != value.month:
                return person | {
                    column: value.replace(month=value.day, day=value.month)
                }
            return person | {
                column: value.replace(day=value.day + (10 if value.day < 15 else -10))
            }
        prefix = value[:index]
        char = value[index]
        next_char = value[index + 1]
        suffix = value[index + 2 :]
        typos = [
            f"é{next_char}",
            next_char,
            f"é{char}{next_char}",
            f"{next_char}{char}",
        ]
        return person | {column: prefix + self.random.choice(typos) + suffix}

    def partly_changed(self, person: dict) -> dict:
        new_details = {
            name: value
            for name, value in self.details().items()
            if name not in ("gender", "blood_type")
        }
        return person | {
            name: value
            for name, value in new_details.items()
            if self.random.random() < 0.2
        }


@pytest.mark.usefixtures("as_on_a_cluster")
def test_fuzzy_matching_distinguishes_typos_from_different_people_with_similar_names(
    spark, tmp_path, store
):
    generator = PersonGenerator()
    existing = [generator.person() for _ in range(1500)]
    duplicates = [
        generator.partly_changed(generator.with_slip(person))
        for person in existing[:200]
    ]
    non_matches = [
        generator.with_slip(person) | generator.details()
        for person in existing[200:500]
    ]
    incoming = [
        record | {"date_of_birth": str(record["date_of_birth"])}
        for record in duplicates + non_matches
    ]
    folder = write_tables(tmp_path / "in", patients=existing, patients_raw=incoming)

    candidates_df = queries.fuzzy_patient_matching(
        spark, folder, store.root, min_probability=0
    )
    assert rows(candidates_df, "kept_id", "other_id") == [(i, i) for i in range(1, 501)]
    assert set(rows(candidates_df, "kept_table", "other_table")) == {
        ("patients", "patients_raw")
    }
    matched_ids = {
        kept_id
        for kept_id, probability in rows(candidates_df, "kept_id", "match_probability")
        if probability >= 0.5
    }
    true_positive_count = len(matched_ids & set(range(1, 201)))
    assert true_positive_count >= 0.97 * 200 and true_positive_count >= 0.99 * len(
        matched_ids
    )
    model_params = {
        (parameter, subject): value
        for parameter, subject, value in rows(store["match_model"])
    }
    assert model_params["match_agreement", "phone"] == pytest.approx(0.8, abs=0.08)
    assert model_params["prior", "last_name"] == pytest.approx(0.4, abs=0.1)


def to_raw_records(records) -> list[dict]:
    return [
        record | {"date_of_birth": str(record["date_of_birth"])} for record in records
    ]


def test_fuzzy_matching_tolerates_two_typos_invalid_dates_and_nulls_but_excludes_relatives(
    spark, tmp_path
):
    generator = PersonGenerator()
    existing = [generator.person() for _ in range(600)]
    # Care home residents share a phone number and address, so each of those blocking keys gets one large block.
    existing[::3] = [
        person | {"phone": "5550100", "address": "1 Home Road", "email": None}
        for person in existing[::3]
    ]
    corruptions = [
        lambda person: {
            "first_name": person["first_name"][1:],
            "last_name": f"{person['last_name']}é",
        },
        lambda person: {"date_of_birth": f"{person['date_of_birth']:%Y-%m}-35"},
        lambda person: {"first_name": None},
        lambda person: {"last_name": generator.word(7)},
    ]
    duplicates = [
        person | corruptions[i % 4](person) for i, person in enumerate(existing[:400])
    ]
    household_columns = ("last_name", "phone", "address", "insurance_id")
    relatives = [
        generator.person() | {column: person[column] for column in household_columns}
        for person in existing[400:]
    ]
    folder = write_tables(
        tmp_path, patients=existing, patients_raw=to_raw_records(duplicates + relatives)
    )
    matched_pairs = rows(
        queries.fuzzy_patient_matching(spark, folder), "kept_id", "other_id"
    )
    true_positives = set(matched_pairs) & {(i, i) for i in range(1, 401)}
    assert len(true_positives) >= 0.97 * 400 and len(true_positives) >= 0.99 * len(
        matched_pairs
    )


def test_candidate_pairs_are_independent_of_input_order(spark):
    def get_candidate_pairs(records):
        raw_df = create_df(spark, PATIENT_FEED.staged, to_raw_records(records))
        existing_df = create_df(spark, PATIENTS, [])
        pairs_df = matching.candidate_pairs(
            matching.normalize_records(raw_df, existing_df)
        )
        return {
            frozenset(pair)
            for pair in rows(pairs_df, "kept.source_id", "other.source_id")
        }

    generator = PersonGenerator()
    base_person = generator.person()
    same_name_records = [
        base_person | generator.details() | {"patient_id": f"P{i}"} for i in range(40)
    ]
    same_name_records[-2:] = [
        person | {"gender": "O", "blood_type": "AB-"}
        for person in same_name_records[-2:]
    ]
    assert (
        {"P38", "P39"}
        in get_candidate_pairs(same_name_records)
        == get_candidate_pairs(same_name_records[::-1])
    )


def test_fit_raises_when_model_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr(matching, "MAX_ITERATIONS", 1)
    comparisons_df = spark.range(5).selectExpr(
        "'none' AS difference",
        *[f"true AS {name}" for name in matching.EVIDENCE_FIELDS],
    )
    with pytest.raises(ArithmeticError):
        matching.MatchModel.fit(
            comparisons_df, dict.fromkeys(matching.EVIDENCE_FIELDS, 0.1)
        )


def test_merge_reassigns_admissions_detects_readmissions_and_is_idempotent(
    spark, tmp_path, store
):
    def make_admission(patient_id, admission_day, discharge_day):
        dates = {
            "admission_date": date(2024, 1, admission_day),
            "discharge_date": date(2024, 1, discharge_day),
        }
        return {"patient_id": patient_id} | dates

    names = {"P1": "Zoë", "P2": " ZOË\xa0", "P3": "Zoe", "P4": " ", "P5": ""}
    patients = [
        {"source_patient_id": source_id, "first_name": name}
        for source_id, name in names.items()
    ]
    admissions = [
        make_admission(2, 1, 2),
        make_admission(2, 5, 6),
        make_admission(1, 5, 9),
        make_admission(1, 20, 21),
        make_admission(3, 10, 11),
    ]
    folder = write_tables(tmp_path / "in", patients=patients, admissions=admissions)
    assert rows(queries.merge_duplicate_patients(spark, folder, store.root)) == [
        (1, 1, 2, 4, 0),
        (2, 1, 2, 0, 3),
    ]
    assert queries.merge_duplicate_patients(spark, folder, store.root).isEmpty()
    assert rows(store["admissions"], "admission_id", "patient_id") == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 1),
        (5, 3),
    ]
    assert rows(store["patients"], "patient_id") == [(1,), (3,), (4,), (5,)]
    assert rows(
        store["merged_patients"], "patient_id", "source_patient_id", "kept_patient_id"
    ) == [(2, "P2", 1)]
    assert rows(store["patient_id_crosswalk"])[:2] == [
        ("P1", 1, "direct"),
        ("P2", 1, "duplicate"),
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_candidate_pair_count_is_linear_for_placeholder_names(spark):
    records = [
        make_registration(f"P{i}", "John", "Doe", "1970-01-01") for i in range(2000)
    ]
    raw_df = create_df(
        spark,
        PATIENT_FEED.staged,
        [*records, make_registration("P", "Jon", "Doe", "1970-01-01")],
    )
    assert (
        matching.candidate_pairs(
            matching.normalize_records(raw_df, create_df(spark, PATIENTS, []))
        ).count()
        == 2000
    )


def test_finds_duplicate_among_similar_records_without_comparing_all_pairs(spark):
    records = [
        make_registration(f"P{i}", f"Baby {i:03d}", "Doe", "2024-01-01")
        for i in range(1000)
    ]
    records[776]["phone"], records[777]["phone"] = "(555) 010-0199", "+1 555 010 0199"
    normalized_df = matching.normalize_records(
        create_df(spark, PATIENT_FEED.staged, records), create_df(spark, PATIENTS, [])
    )
    pairs = rows(
        matching.candidate_pairs(normalized_df), "kept.source_id", "other.source_id"
    )
    assert ("P776", "P777") in pairs and len(pairs) <= 3 * len(records)


def test_fuzzy_matching_handles_edge_case_and_empty_tables(
    spark, awkward_tables, tmp_path
):
    candidates = rows(
        queries.fuzzy_patient_matching(spark, awkward_tables, min_probability=0)
    )
    assert len({(row[:2], row[4:6]) for row in candidates}) == len(candidates) > 0
    assert all(0 <= row[-1] <= 1 for row in candidates)
    assert queries.fuzzy_patient_matching(spark, write_tables(tmp_path)).isEmpty()
