"""A small made-up folder of downloads: which files count, and what is said about the rest."""

import os
import zipfile

from corazon.sources.downloads import catalog_files, newest_files, unpack_archives


def test_the_newest_usable_download_counts(spark, scratch):
    folder, target = f"{scratch}/in", f"{scratch}/out"
    os.makedirs(folder)
    for name, members in {"egresos_2020_20260101": {"diccionario_egresos.csv": "x", "egresos.csv": "ID|SEXO\n1|2\n"}, "egresos_2020_20260301": {"readme.txt": "x"}}.items():
        with zipfile.ZipFile(f"{folder}/{name}.zip", "w") as archive:
            for member, text in members.items():
                archive.writestr(member, text)
    for name, content in {"defunciones_20260501.zip": b"PK", "defunciones_20260601.zip": b"PK" * 40, "poblacion_20260101.csv": b"ANO\n1\n", "poblacion_20260201.csv": b"ANO\n2\n",
                          "CAT_ENTIDADES.csv": b"EDO|DESCRIP\n1|M\xe9xico\n", "CAT_SEXO.csv": "CLAVE,DESCRIP\n1,Niña\n".encode()}.items():
        with open(f"{folder}/{name}", "wb") as file:
            file.write(content)
    states = {os.path.basename(r.RUTA): (r.MIEMBRO, r.ESTADO) for r in unpack_archives(spark, folder, target).collect()}
    assert states == {
        "egresos_2020_20260101.zip": ("egresos.csv", "OK"), "egresos_2020_20260301.zip": (None, "SIN_MIEMBRO_DE_DATOS"),
        "defunciones_20260501.zip": (None, "MENOR_A_22_BYTES"), "defunciones_20260601.zip": (None, "ZIP_INVALIDO"),
    }
    plan = unpack_archives(spark, folder, target)._jdf.queryExecution().executedPlan().toString()
    assert "length" in plan and "content" not in plan  # whole archives never enter a task's memory
    found = {source: os.path.basename(path) for source, path in newest_files(spark, [folder, target]).items()}
    assert found == {"egresos_2020": "egresos_2020_20260101.csv", "poblacion": "poblacion_20260201.csv"}
    catalogs = {c.name: (c.key, c.label, c.sep, c.encoding) for c in catalog_files(spark, folder)}
    assert catalogs == {"ENTIDADES": ("EDO", "DESCRIP", "|", "ISO-8859-1"), "SEXO": ("CLAVE", "DESCRIP", ",", "UTF-8")}
