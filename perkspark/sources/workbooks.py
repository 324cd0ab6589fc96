"""Spreadsheet workbooks (.xlsx) as a Spark source and sink.

Files are read with ``binaryFile`` and decoded on the executors, one workbook per
task (a workbook is a zip archive and cannot be split). Only the first sheet is
read; its first line is the header; every cell arrives as text, empty cells as
NULL. The decoder handles shared and inline strings and sparse rows.
"""

from __future__ import annotations

import datetime as dt
import io
import os
import re
import unicodedata
import zipfile
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perkspark.session import work_dir

#: Data rows of one written workbook; longer ones go on in further files, named by their first row.
MAX_ROWS = 5000
_LATER = re.compile(r"\.from-row-(\d+)(?=\.[^.]*$|$)")

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"

RH_COLUMNS = ["id_salarie", "nom", "prenom", "date_naissance", "bu", "date_embauche", "salaire_brut",
              "type_contrat", "nb_jours_cp", "adresse_domicile", "mode_deplacement"]
SPORT_COLUMNS = ["id_salarie", "pratique_sport"]
LANDING_COLUMNS = ["kind", "source_file", "row_number", *RH_COLUMNS, "pratique_sport"]

# Header names of the HR and declaration sheets, in column order.
RH_HEADERS = ["ID salarié", "Nom", "Prénom", "Date de naissance", "BU", "Date d'embauche", "Salaire brut",
              "Type de contrat", "Nombre de jours de CP", "Adresse du domicile", "Moyen de déplacement"]
SPORT_HEADERS = ["ID salarié", "Pratique d'un sport"]
# Canonical column -> accepted headers (compared after normalisation).
HEADER_ALIASES = {
    "id_salarie": ["ID salarié", "matricule"],
    "nom": ["Nom", "name", "last_name"],
    "prenom": ["Prénom", "first_name"],
    "date_naissance": ["Date de naissance"],
    "bu": ["BU"],
    "date_embauche": ["Date d'embauche"],
    "salaire_brut": ["Salaire brut"],
    "type_contrat": ["Type de contrat"],
    "nb_jours_cp": ["Nombre de jours de CP"],
    "adresse_domicile": ["Adresse du domicile"],
    "mode_deplacement": ["Moyen de déplacement"],
    "pratique_sport": ["Pratique d'un sport", "sport", "sport_type"],
}


def normalize_header(h: str | None) -> str:
    """Trim, drop accents, lower-case, keep letters and digits."""
    s = unicodedata.normalize("NFKD", (h or "").strip())
    s = "".join(ch for ch in s if not unicodedata.combining(ch)).lower()
    return re.sub(r"[^0-9a-z]", "", s)


_ALIAS_INDEX = {normalize_header(a): canon for canon, al in HEADER_ALIASES.items() for a in al}


def resolve_headers(headers: list[str | None], required: list[str]) -> dict[str, int]:
    """Canonical column -> sheet column index; the first matching header wins."""
    found: dict[str, int] = {}
    for i, h in enumerate(headers):
        canon = _ALIAS_INDEX.get(normalize_header(h))
        if canon and canon not in found:
            found[canon] = i
    missing = [c for c in required if c not in found]
    if missing:
        raise ValueError(f"missing required columns {missing} in headers {headers}")
    return found


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + ord(ch) - 64
    return n - 1


def read_first_sheet(content: bytes) -> list[list[str | None]]:
    """The cells of the first sheet as text, row by row (missing cells are None)."""
    z = zipfile.ZipFile(io.BytesIO(content))
    names = set(z.namelist())
    shared: list[str] = []
    if "xl/sharedStrings.xml" in names:
        for si in ET.fromstring(z.read("xl/sharedStrings.xml")).iter(f"{_NS}si"):
            shared.append("".join(t.text or "" for t in si.iter(f"{_NS}t")))
    sheet = "xl/worksheets/sheet1.xml"
    if "xl/workbook.xml" in names and "xl/_rels/workbook.xml.rels" in names:
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        first = next(wb.iter(f"{_NS}sheet"), None)
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        if first is not None:
            rid = first.get(f"{_REL_NS}id")
            for rel in rels:
                if rel.get("Id") == rid:
                    target = rel.get("Target").lstrip("/")
                    sheet = target if target.startswith("xl/") else "xl/" + target
    rows: list[list[str | None]] = []
    for row in ET.fromstring(z.read(sheet)).iter(f"{_NS}row"):
        r_index = int(row.get("r")) - 1 if row.get("r") else len(rows)
        while len(rows) < r_index:
            rows.append([])
        cells: list[str | None] = []
        for c in row.iter(f"{_NS}c"):
            idx = _col_index(c.get("r")) if c.get("r") else len(cells)
            while len(cells) < idx:
                cells.append(None)
            kind = c.get("t")
            if kind == "inlineStr":
                val = "".join(t.text or "" for t in c.iter(f"{_NS}t"))
            else:
                v = c.find(f"{_NS}v")
                val = v.text if v is not None else None
                if kind == "s" and val is not None:
                    val = shared[int(val)]
            cells.append(val)
        rows.append(cells)
    return rows


def _decode(batches):
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            rows = read_first_sheet(bytes(content))
            if not rows:
                raise ValueError(f"empty workbook: {path}")
            headers = rows[0]
            is_sport = any(_ALIAS_INDEX.get(normalize_header(h)) == "pratique_sport" for h in headers)
            kind, cols = ("sport", SPORT_COLUMNS) if is_sport else ("rh", RH_COLUMNS)
            where = resolve_headers(headers, cols)
            fname = os.path.basename(path)
            later = _LATER.search(fname)
            fname = _LATER.sub("", fname)
            for n, cells in enumerate(rows[1:], start=int(later[1]) if later else 1):
                vals = {c: (cells[i] if i < len(cells) else None) for c, i in where.items() if c in cols}
                vals = {c: (v if v not in (None, "") else None) for c, v in vals.items()}
                if all(v is None for v in vals.values()):
                    continue
                rec = {c: None for c in LANDING_COLUMNS}
                rec.update(vals)
                rec.update(kind=kind, source_file=fname, row_number=n)
                out.append(rec)
        yield pd.DataFrame(out, columns=LANDING_COLUMNS)


LANDING_SCHEMA = ("kind string, source_file string, row_number bigint, "
                  + ", ".join(f"{c} string" for c in RH_COLUMNS) + ", pratique_sport string")


def read_workbooks(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Landing rows of every workbook in ``folder``; an empty folder is an error.

    Files that ``write_workbooks`` split count as one, with row numbers that go on.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(folder))
    if files.isEmpty():
        raise FileNotFoundError(f"no workbook in {folder}")
    return files.select("path", "content").mapInPandas(_decode, LANDING_SCHEMA)


def land_raw(rows: DataFrame, kind: str, inserted_at: dt.datetime) -> DataFrame:
    """Raw-table rows of one kind with new ids in file then row order.

    Ids come from per-file offsets (one small row per file) plus the row's rank in
    its file, so no task ever sees all rows.
    """
    cols = RH_COLUMNS if kind == "rh" else SPORT_COLUMNS
    r = rows.where(F.col("kind") == kind)
    per_file = r.groupBy("source_file").agg(F.count(F.lit(1)).alias("n"))
    offsets = per_file.withColumn(
        "offset", F.coalesce(F.sum("n").over(Window.orderBy("source_file")
                                             .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    rank = F.row_number().over(Window.partitionBy("source_file").orderBy("row_number"))
    ranked = r.withColumn("_rank", rank).join(offsets.select("source_file", "offset"), "source_file")
    out = ranked.select((F.col("offset") + F.col("_rank")).cast("bigint").alias("id"), *cols,
                        "source_file", F.lit(inserted_at).cast("timestamp_ntz").alias("inserted_at"))
    if kind == "sport":
        out = out.select("id", "id_salarie", "pratique_sport", "inserted_at", "source_file")
    return out


def _cell(col: int, row: int, value) -> str:
    ref = ""
    n = col + 1
    while n:
        n, rem = divmod(n - 1, 26)
        ref = chr(65 + rem) + ref
    if value is None or (isinstance(value, float) and value != value) or value == "":
        return ""
    return f'<c r="{ref}{row}" t="inlineStr"><is><t xml:space="preserve">{escape(str(value))}</t></is></c>'


def workbook_bytes(headers: list[str], rows: list[list]) -> bytes:
    """A one-sheet workbook with inline-string cells (empty values are left out)."""
    lines = []
    for r, vals in enumerate([headers] + rows, start=1):
        lines.append(f'<row r="{r}">' + "".join(_cell(i, r, v) for i, v in enumerate(vals)) + "</row>")
    sheet = ('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
             '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
             + "".join(lines) + "</sheetData></worksheet>")
    parts = {
        "[Content_Types].xml": '<?xml version="1.0" encoding="UTF-8"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"><Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/><Default Extension="xml" ContentType="application/xml"/><Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/><Override PartName="/xl/worksheets/sheet1.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/></Types>',
        "_rels/.rels": '<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" Target="xl/workbook.xml"/></Relationships>',
        "xl/workbook.xml": '<?xml version="1.0" encoding="UTF-8"?><workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets><sheet name="Feuil1" sheetId="1" r:id="rId1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet1.xml"/></Relationships>',
        "xl/worksheets/sheet1.xml": sheet,
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in parts.items():
            z.writestr(name, text)
    return buf.getvalue()


def _numbered(df: DataFrame, file_col: str, order_col: str) -> DataFrame:
    """``df`` with ``_row``, each row's number in its file, without a task that sees a whole file."""
    path = work_dir(df.sparkSession, "workbook-rows")
    (df.repartitionByRange(F.col(file_col), F.col(order_col).asc_nulls_last())
     .withColumn("_range", F.spark_partition_id()).write.parquet(path))
    rows = df.sparkSession.read.parquet(path)
    before = Window.partitionBy("_file").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(F.col(file_col).alias("_file"), F.col("_range").alias("_part")).agg(F.count("*").alias("n"))
               .withColumn("_offset", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n"))
    within = Window.partitionBy(file_col, "_range").orderBy(F.col(order_col).asc_nulls_last())
    return (rows.withColumn("_rank", F.row_number().over(within))
            .join(offsets, F.col(file_col).eqNullSafe(F.col("_file")) & (F.col("_range") == F.col("_part")))
            .withColumn("_row", F.col("_offset") + F.col("_rank")).drop("_file", "_part", "_range", "_rank", "_offset"))


def write_workbooks(df: DataFrame, out_dir: str, file_col: str, order_col: str, columns: list[str],
                    headers: list[str], max_rows: int = MAX_ROWS) -> DataFrame:
    """Workbooks for each value of ``file_col`` under ``out_dir``, rows ordered by ``order_col``.

    A workbook has up to ``max_rows`` data rows; the rest of a longer one goes to ``<name>.from-row-<n>.xlsx``.
    Each file is written by the task holding its rows, through the executors' file system, so a
    cluster needs a shared mount at ``out_dir``; returns (file, rows written).
    """
    out_dir = out_dir.removeprefix("file://").removeprefix("file:")

    def write_one(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_row")
        name, first = str(pdf[file_col].iloc[0]), int(pdf["_row"].iloc[0])
        if first > 1:
            stem, ending = os.path.splitext(name)
            name = f"{stem}.from-row-{first}{ending}"
        rows = [[None if pd.isna(v) else v for v in rec] for rec in pdf[columns].itertuples(index=False)]
        os.makedirs(out_dir, exist_ok=True)
        with open(os.path.join(out_dir, name), "wb") as f:
            f.write(workbook_bytes(headers, rows))
        return pd.DataFrame({"file": [name], "rows": [len(rows)]})

    numbered = _numbered(df.select(file_col, order_col, *columns), file_col, order_col)
    return (numbered.groupBy(file_col, F.floor((F.col("_row") - 1) / max_rows).alias("_book"))
            .applyInPandas(write_one, "file string, rows bigint"))
