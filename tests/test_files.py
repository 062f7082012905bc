"""Landed text files with drifting layouts, read by column name."""

import os

import pytest

from corazon.sources.landed_files import describe_files, discharge_file_headers, first_lines, read_discharge_files, schema_drift

# Made-up discharge files for the test: layouts differ in delimiter, header case, column order,
# missing and extra columns; one holds only a header and two are not discharge files.
FILES = {
    "bronze/egresos_2017_a.txt": [
        "id|ingre|egreso|dias_esta|cveedad|edad|nacioen|sexo|entidad|motegre|afecprin|vez|mes_estadistico",
        "1|2017-01-01|2017-01-03|2|3|70|2|1|15|1|I219|1|01",
        "2||2017-02-03|1|3|NA|2|2|09|5|J189|2|02",
    ],
    "bronze/egresos_2020_b.csv": [
        "MES_ESTADISTICO,VEZ,AFECPRIN,MOTEGRE,ENTIDAD,SEXO,NACIOEN,EDAD,CVEEDAD,DIAS_ESTA,EGRESO,INGRE,ID",
        "03,1,I10X,1,15,2,2,55,3,0,2020-03-05,2020-03-05,7",
    ],
    "bronze/egresos_2015_c.txt": [
        "ID|INGRE|EGRESO|DIAS_ESTA|CVEEDAD|EDAD|NACIOEN|SEXO|ENTIDAD|MOTEGRE|AFECPRIN|MES_ESTADISTICO",
        "9|01/02/2015|03/02/2015|2|3|40|1|1|1|1|I500|02",
    ],
    "bronze/egresos_2023_d.csv": [
        "ID,INGRE,EGRESO,DIAS_ESTA,CVEEDAD,EDAD,NACIOEN,SEXO,ENTIDAD,MOTEGRE,AFECPRIN,VEZ,MES_ESTADISTICO,DIAG_TEXTO",
        '11,2023-01-01,2023-01-02,1,3,33,2,1,7,1,I219,1,01,"Texto, con coma"',
    ],
    "bronze/egresos_2024_h.csv": [
        "ID,INGRE,EGRESO,DIAS_ESTA,CVEEDAD,EDAD,NACIOEN,SEXO,ENTIDAD,MOTEGRE,AFECPRIN,VEZ,MES_ESTADISTICO",
    ],
    "bronze/Egresos_2019_x.txt": ["ID|INGRE", "5|2019-01-01"],
    "bronze/poblacion_2020.csv": ["CLAVE,ANO", "1,2020"],
}


def _write(root):
    for rel, lines in FILES.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as handle:
            handle.write("\n".join(lines))
    return root


def test_read_discharge_files_binds_by_name(spark, scratch):
    root = _write(os.path.join(scratch, "landed"))
    rows = {(r["RUTA"], r["ID"]): r.asDict() for r in read_discharge_files(spark, root).collect()}
    assert set(rows) == {
        ("bronze/egresos_2017_a.txt", "1"), ("bronze/egresos_2017_a.txt", "2"),
        ("bronze/egresos_2020_b.csv", "7"), ("bronze/egresos_2015_c.txt", "9"), ("bronze/egresos_2023_d.csv", "11"),
    }
    reordered = rows[("bronze/egresos_2020_b.csv", "7")]
    assert (reordered["AFECPRIN"], reordered["MES_ESTADISTICO"], reordered["EGRESO"]) == ("I10X", "03", "2020-03-05")
    assert rows[("bronze/egresos_2017_a.txt", "2")]["INGRE"] is None
    assert rows[("bronze/egresos_2015_c.txt", "9")]["VEZ"] is None
    assert rows[("bronze/egresos_2023_d.csv", "11")]["MES_ESTADISTICO"] == "01"


def test_describe_and_drift(spark, scratch):
    root = _write(os.path.join(scratch, "landed"))
    described = {r["RUTA"]: r for r in describe_files(spark, root).collect()}
    assert len(described) == len(FILES)
    assert described["bronze/egresos_2017_a.txt"]["SEPARADOR"] == "|"
    assert described["bronze/egresos_2017_a.txt"]["COLUMNAS"][0] == "ID"
    assert described["bronze/egresos_2017_a.txt"]["LINEAS"] == 2
    assert described["bronze/egresos_2024_h.csv"]["LINEAS"] == 0
    assert described["bronze/Egresos_2019_x.txt"]["LEIDO"] is False
    assert described["bronze/poblacion_2020.csv"]["LEIDO"] is False
    drift = {(r["RUTA"], r["COLUMNA"], r["ESTADO"]) for r in schema_drift(discharge_file_headers(spark, root)).collect()}
    assert drift == {("bronze/egresos_2015_c.txt", "VEZ", "FALTA"), ("bronze/egresos_2023_d.csv", "DIAG_TEXTO", "EXTRA")}


def test_delimited_round_trip(spark, small_dir, scratch):
    """Deaths and population written as CSV with lower-case headers read back equal to the tables."""
    from corazon.sources.delimited import read_deaths_csv, read_population_csv
    from tests.compare import rows_of_spark

    for table, reader in (("defunciones", read_deaths_csv), ("poblacion", read_population_csv)):
        frame = spark.read.parquet(os.path.join(small_dir, f"{table}.parquet"))
        path = os.path.join(scratch, table)
        frame.toDF(*[c.lower() for c in frame.columns]).write.csv(
            path, header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
        )
        back = reader(spark, path).select(*frame.columns)
        assert back.schema == frame.schema or [f.dataType for f in back.schema] == [f.dataType for f in frame.schema]
        assert rows_of_spark(back) == rows_of_spark(frame)


def test_catalog_files_with_their_own_delimiter_and_encoding(spark, scratch):
    """A Latin-1 pipe file and a UTF-8 comma file read back with accents and repeated keys intact."""
    from corazon.sources.catalogs import CatalogFile, load_catalog_files

    latin = os.path.join(scratch, "reasons.csv")
    with open(latin, "w", encoding="iso-8859-1") as handle:
        handle.write("CLAVE|DESCRIP\n1|CURACIÓN\n5|DEFUNCIÓN\n5|DEFUNCIÓN (REVISIÓN)\n")
    comma = os.path.join(scratch, "types.csv")
    with open(comma, "w", encoding="utf-8") as handle:
        handle.write('CLAVE,DESCRIP\n1,Enfermedad\n5,"Operación, legal"\n')
    specs = [
        CatalogFile("MOT_EGRESO", latin, "CLAVE", "DESCRIP", "|", "ISO-8859-1"),
        CatalogFile("TIPO_DEF", comma, "CLAVE", "DESCRIP", ",", "UTF-8"),
    ]
    tables = load_catalog_files(spark, specs)
    assert sorted(tuple(r) for r in tables["MOT_EGRESO"].collect()) == [
        ("MOT_EGRESO", "1", "CURACIÓN"), ("MOT_EGRESO", "5", "DEFUNCIÓN"), ("MOT_EGRESO", "5", "DEFUNCIÓN (REVISIÓN)")]
    assert sorted(tuple(r) for r in tables["TIPO_DEF"].collect()) == [
        ("TIPO_DEF", "1", "Enfermedad"), ("TIPO_DEF", "5", "Operación, legal")]


def test_typed_csv_turns_junk_into_null(spark, scratch):
    from corazon.sources.delimited import read_deaths_csv

    path = os.path.join(scratch, "deaths.csv")
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("ent_resid,causa_def,edad,extra\n15,I219,4065,a\nNA,I10X,,b\n3000000000, J189 ,4x,c\n")
    rows = sorted((tuple(r) for r in read_deaths_csv(spark, path).collect()), key=str)
    assert rows == sorted([(15, "I219", 4065, "a"), (None, "I10X", None, "b"), (None, " J189 ", None, "c")], key=str)


def test_file_names_and_encodings_of_landed_files(spark, scratch):
    folder = os.path.join(scratch, "bronze", "copia de bronze")
    os.makedirs(folder)
    for name in ("egresos año 2018.csv", "egresos[1]+x.csv"):
        with open(os.path.join(folder, name), "w", encoding="latin-1") as file:
            file.write("id,sexo\n7,niña\n")
    read = read_discharge_files(spark, os.path.join(scratch, "bronze"), encoding="ISO-8859-1")
    expected = {(f"copia de bronze/{name}", "7", "niña") for name in ("egresos año 2018.csv", "egresos[1]+x.csv")}
    assert {(r["RUTA"], r["ID"], r["SEXO"]) for r in read.collect()} == expected


def test_only_the_newest_snapshot_of_a_source_is_read(spark, scratch):
    names = ("egresos_2023_20260115.csv", "egresos_2023_20260408.csv", "egresos_2022_20250101.csv", "egresos_sueltos.csv")
    for name in names:
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as file:
            file.write('id,sexo\n7,""\n')
    rows = read_discharge_files(spark, scratch, newest_only=True).collect()
    assert {r["RUTA"] for r in rows} == set(names[1:])
    assert all(r["SEXO"] is None for r in rows)


def test_workbooks_are_refused(spark, scratch):
    from corazon.sources.delimited import read_deaths_csv

    with open(os.path.join(scratch, "egresos_2022_20250101.XLSX"), "wb") as file:
        file.write(b"PK made up for this test")
    with pytest.raises(ValueError, match="egresos_2022_20250101.XLSX"):
        read_discharge_files(spark, scratch)
    with pytest.raises(ValueError, match="workbooks"):
        read_deaths_csv(spark, os.path.join(scratch, "deaths.xls"))


def test_headers_of_many_files_take_one_job(spark, scratch):
    for n in range(40):
        with open(os.path.join(scratch, f"egresos {n}%20.csv"), "wb") as file:
            file.write(b"" if n == 0 else b"\n1,2" if n == 1 else f"\ufeffID,A\u00d1O{n}\r\n1,2\r\n".encode())
    paths = [os.path.join(scratch, name) for name in os.listdir(scratch)]
    context = spark.sparkContext
    context.setJobGroup("headers", "first lines")
    lines = first_lines(spark, [f"file:{path}" for path in paths])
    assert len(context.statusTracker().getJobIdsForGroup("headers")) == 1
    context.setLocalProperty("spark.jobGroup.id", None)
    names = {path.rsplit("/", 1)[-1]: line for path, line in lines.items()}
    assert names == {"egresos 1%20.csv": ""} | {f"egresos {n}%20.csv": f"ID,A\u00d1O{n}" for n in range(2, 40)}
    assert first_lines(spark, paths[:3]).keys() <= set(paths) and first_lines(spark, []) == {}
