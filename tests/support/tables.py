"""Helpers for building test rows and writing them to input tables."""

import os
import random
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cohortcast.schemas import GRADE_4, LABEL, TABLE_SCHEMAS, Subject


def read_rows(tables_dir: str | Path, table_name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{table_name}.parquet").to_pylist()


def append_file(tables_dir: str | Path, table_name: str, rows: Iterable[dict]) -> None:
    """Append a Parquet file to the table with a later mtime than the previous files. Omitted columns are null."""
    folder = Path(tables_dir, f"{table_name}.parquet")
    folder.mkdir(parents=True, exist_ok=True)
    part_no = len(list(folder.iterdir()))
    file = folder / f"part-{part_no:03d}.parquet"
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name])),
        file,
    )
    os.utime(file, (1_700_000_000 + part_no, 1_700_000_000 + part_no))


def shuffle_and_split(rows: list[dict], n_parts: int) -> list[list[dict]]:
    shuffled = random.Random(7).sample(rows, len(rows))
    return [shuffled[part::n_parts] for part in range(n_parts)]


def make_pupil(
    fiche: str,
    annee: str,
    label: float | None = None,
    subject: Subject = GRADE_4,
    **columns,
) -> dict:
    """Build a synthetic pupil row in client 007's 2022 cohort at moment 0, unless overridden by ``columns``."""
    int_defaults = {
        column.name: 0
        for column in subject.schema
        if column.dataType.simpleString() == "bigint"
    }
    cohort = {
        "id_client": "007",
        "annee_prediction": "2022",
        "moment": "0",
        "organisme": "007",
    }
    return {
        **int_defaults,
        **cohort,
        "fiche": fiche,
        "annee": annee,
        LABEL: label,
        **columns,
    }


def make_cohort_rows(client, years=("2018", "2019", "2022"), **target_year_overrides):
    """Build ten pupil rows per year, labelling those with a mark below 60 as failing."""
    return [
        make_pupil(
            f"{year}-{mark}",
            year,
            float(mark < 60),
            id_client=client,
            resultat_final_3e_ecrire=float(mark),
        )
        | (target_year_overrides if year == "2022" else {})
        for year in years
        for mark in range(45, 95, 5)
    ]


def make_logged_score(
    score_id: int, fiche: str, type_dataset: str = "Prediction", **columns
) -> dict:
    """Build a score record for the grade-4 target row returned by ``make_pupil(fiche, "2022")``."""
    entry = {
        "score_id": score_id,
        "sujet": GRADE_4.code,
        "scored_at": datetime(2022, 9, 1, tzinfo=UTC),
    }
    return {
        **make_pupil(fiche, "2022"),
        **entry,
        "type_dataset": type_dataset,
        **columns,
    }


def format_csv_line(row: dict, columns: Iterable[str]) -> str:
    def format_field(value) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"' if "," in text or '"' in text else text
        )

    return ",".join(format_field(row.get(column)) for column in columns)


def make_incoming_lines(
    delivery_id: int, rows: list[dict], client: str = "007", header: str | None = None
) -> list[dict]:
    """Build the ``incoming_lines`` rows for one delivery of a client's grade-4 extract."""
    lines = [
        header or ",".join(GRADE_4.columns),
        *(format_csv_line(row, GRADE_4.columns) for row in rows),
    ]
    delivery = {
        "delivery_id": delivery_id,
        "file_path": f"incoming/ERE4P_{client}_2022_0_raw.csv",
    }
    return [
        {**delivery, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, 1)
    ]
