"""Test helpers that copy a folder of input tables and inject synthetic data quality issues."""

import random
import unicodedata
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NON_NULLABLE_COLUMNS = {
    "presidential_stations": {"line_id", "annee", "tour", "received_at"},
    "municipal_stations": {"file_path", "row_no", "candidate_cells", "received_at"},
}

TEXT_MUTATIONS: list[Callable[[str], str]] = [
    str.lower,
    str.upper,
    lambda text: text + "  ",
    lambda text: "\t" + text + "\N{NO-BREAK SPACE}",
    lambda text: text.replace(" ", "\N{NO-BREAK SPACE}"),
    lambda text: unicodedata.normalize("NFD", text),
    lambda text: f'{text}, "dit" 100%',
    lambda text: "",
]
EDGE_CASE_CELLS = [
    None,
    "",
    " 7",
    "7\n",
    "-1",
    "1.0",
    "007",
    "1234567890",
    "\N{ARABIC-INDIC DIGIT ONE}",
]
EDGE_CASE_LABELS = ["", " 2eme", "007eme", "1" * 18 + "e", "1" * 19 + "e"]
EDGE_CASE_PERCENTAGES = [
    "",
    "1e1",
    "-1,0",
    "1,",
    ",5",
    "\t12.5\N{NO-BREAK SPACE}",
    "1,0123456789",
]


def write_dirty_copy(source_dir: str, target_dir: Path) -> str:
    """Copy the election tables, adding nulls, duplicates, spelling variants and skew toward one district."""
    chance = random.Random(7)
    for name, corrupt in _CORRUPTERS_BY_TABLE.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        # Duplicate rows must stay identical, so deduplicate first and add duplicates after corruption.
        rows = list({repr(row): row for row in table.to_pylist()}.values())
        corrupt(rows, chance)
        if name in NON_NULLABLE_COLUMNS:
            for row in rows:
                if chance.random() < 0.2:
                    row[
                        chance.choice(
                            [c for c in row if c not in NON_NULLABLE_COLUMNS[name]]
                        )
                    ] = None
            rows += chance.choices(rows, k=len(rows) // 10) + rows[:1] * 50
        chance.shuffle(rows)
        dirty_table = pa.Table.from_pylist(rows, table.schema)
        pq.write_table(dirty_table, target_dir / f"{name}.parquet", row_group_size=200)
    return str(target_dir)


def _sample_rows(
    rows: list[dict], chance: random.Random, fraction: float = 0.05
) -> list[dict]:
    return chance.sample(rows, max(2, int(len(rows) * fraction)))


def _corrupt_presidential(rows: list[dict], chance: random.Random) -> None:
    for row in _sample_rows(rows, chance, 1 / 3):
        row.update(
            code_circonscription=1, libelle_circonscription="1ere circonscription"
        )
    for row in _sample_rows(rows, chance):
        row.update(
            {c: rows[0][c] for c in ("code_departement", "code_commune", "code_bureau")}
        )
    for row in _sample_rows(rows, chance):
        row["nom2"] = chance.choice(TEXT_MUTATIONS)(row["nom2"] or "")
    for row in _sample_rows(rows, chance):
        row["libelle_circonscription"] = chance.choice(EDGE_CASE_LABELS)
    for row in _sample_rows(rows, chance):
        row["pct_voix_ins"] = chance.choice(EDGE_CASE_PERCENTAGES)
    for row in _sample_rows(rows, chance):
        row.update(nom=None, prenom=None, voix=None)
    for row in _sample_rows(rows, chance, 0.02):
        row.update(
            {
                c: None
                for c in row
                if c.rstrip("0123456789") in ("nom", "prenom", "voix")
            }
        )


def _corrupt_municipal(rows: list[dict], chance: random.Random) -> None:
    for row in _sample_rows(rows, chance, 1 / 3):
        row["num_circ"] = 1
    for row in _sample_rows(rows, chance, 0.2):
        first_cell = row["candidate_cells"][0]
        header = chance.choice(TEXT_MUTATIONS)(first_cell["header"] or "")
        row["candidate_cells"].append({"header": header, "cell": first_cell["cell"]})
        first_cell["cell"] = chance.choice(EDGE_CASE_CELLS)
    for row in _sample_rows(rows, chance):
        row["candidate_cells"].append(None)
    for row in _sample_rows(rows, chance):
        row["candidate_cells"] = []
    for row in _sample_rows(rows, chance, 0.02):
        row.update(annee=2026, tour=chance.choice([1, 3]))


def _make_duplicate_injector(
    column: str | None = None,
) -> Callable[[list[dict], random.Random], None]:
    """Return a function that duplicates sampled rows under new IDs, varying the case or padding of ``column``."""

    def inject_duplicates(rows: list[dict], chance: random.Random) -> None:
        max_id = max(row["id"] for row in rows)
        for offset, row in enumerate(_sample_rows(rows, chance, 0.1), start=1):
            overrides = (
                {column: chance.choice(TEXT_MUTATIONS[:3])(row[column])}
                if column
                else {}
            )
            rows.append(row | {"id": max_id + offset} | overrides)

    return inject_duplicates


def _corrupt_roster(rows: list[dict], chance: random.Random) -> None:
    for row in _sample_rows(rows, chance, 0.2):
        row["line_text"] = chance.choice(TEXT_MUTATIONS)(row["line_text"])


def _corrupt_lookup(rows: list[dict], chance: random.Random) -> None:
    rows_by_name = {row["full_name"]: row for row in rows}
    for row in _sample_rows(rows, chance, 0.2):
        name = chance.choice(TEXT_MUTATIONS)(row["full_name"])
        rows_by_name.setdefault(
            name, {"full_name": name, "party": chance.choice(["éco ", "ECO", "g"])}
        )
    rows[:] = rows_by_name.values()


def _corrupt_rules(rows: list[dict], chance: random.Random) -> None:
    """Chain the surname corrections to check that they are not applied transitively."""
    corrected_names = {row["corrected_nom"] for row in rows}
    for row in rows:
        if row["nom"] in corrected_names:
            row["corrected_nom"] = chance.choice(rows)["nom"]


_CORRUPTERS_BY_TABLE = {
    "presidential_stations": _corrupt_presidential,
    "municipal_stations": _corrupt_municipal,
    "party_lookup": _corrupt_lookup,
    "surname_rules": _corrupt_rules,
    "roster_lines": _corrupt_roster,
    "scrutins": _make_duplicate_injector("type"),
    "bords_politiques": _make_duplicate_injector("label"),
    "candidats": _make_duplicate_injector("nom"),
    "circonscriptions": _make_duplicate_injector(),
    "scrutins_circonscriptions": _make_duplicate_injector(),
    "votes": _make_duplicate_injector(),
}
