"""A hand-worked report over twenty invented rows of one file year.

Each sale pins one rule: first rows give a sale its type and place, areas of
all rows add up, a sale is excluded only when two types each have two or more
rows, counts are rows (not sales), rounding is half to even, the file year
wins over the date, and null keys drop out level by level.
"""

import csv
import io

from helpers import rows_of

from terrastat.operators import report as R
from terrastat.operators import sales as S
from terrastat.schema import REPORT_COLUMNS

VEFA = "Vente en l'état futur d'achèvement"
LOCAL = "Local industriel. commercial ou assimilé"

# Invented transfer rows (id, date, kind, price, department, municipality, parcel, code, label, area).
ROWS = [
    ("2021-1", "2021-01-05", "Vente", 200000, "01", "01001", "01001000AA0001", 1, "Maison", 100),
    ("2021-2", "2021-01-06", "Vente", 300000, "01", "01001", "01001000AA0002", 1, "Maison", 60),
    ("2021-2", "2021-01-06", "Vente", 300000, "01", "01001", "01001000AB0001", 1, "Maison", 40),
    ("2021-3", "2021-01-07", "Adjudication", 700000, "01", "01001", "01001000AA0003", 1, "Maison", 50),
    ("2021-3", "2021-01-07", "Adjudication", 700000, "01", "01001", "01001000AA0003", 2, "Appartement", 50),
    ("2021-4", "2021-01-08", "Vente", 900000, "01", "01001", "01001000AA0004", 1, "Maison", 80),
    ("2021-4", "2021-01-08", "Vente", 900000, "01", "01001", "01001000AA0004", 1, "Maison", 80),
    ("2021-4", "2021-01-08", "Vente", 900000, "01", "01001", "01001000AA0004", 2, "Appartement", 30),
    ("2021-4", "2021-01-08", "Vente", 900000, "01", "01001", "01001000AA0004", 2, "Appartement", 30),
    ("2021-5", "2021-01-09", "Vente", 150000, "01", "01001", "01001000AA0005", 3, "Dépendance", None),
    ("2021-5", "2021-01-09", "Vente", 150000, "01", "01001", "01001000AA0005", 2, "Appartement", 50),
    ("2021-6", "2021-01-10", "Vente", None, "01", "01001", "01001000AA0006", 4, LOCAL, 100),
    ("2021-7", "2021-01-11", "Echange", 100000, "01", "01001", "01001000AA0007", 1, "Maison", 50),
    ("2021-8", "2021-01-12", VEFA, 100020, "2A", "2A004", "2A004000AC0001", 2, "Appartement", 40),
    ("2021-9", "2021-01-13", "Vente", 80000, "75", "75101", "75101000AD0001", 4, LOCAL, 0),
    ("2021-10", "2021-02-01", "Vente", 100060, "2A", "2A004", "2A004000AC0002", 2, "Appartement", 40),
    ("2021-11", "2021-02-02", "Vente", 50000, "2A", "2A004", "2A004000AC0003", None, None, None),
    ("2021-12", "2020-03-15", "Vente", 100000, "2A", "2A004", "2A004000AC0004", 1, "Maison", 100),
    ("2021-13", "2021-03-16", "Vente", 200000, "2A", "2A004", None, 1, "Maison", 100),
    (None, "2021-03-17", "Vente", 500000, "2A", "2A004", "2A004000AC0005", 1, "Maison", 100),
]
SCHEMA = (
    "row_ord long, source_year int, id_mutation string, date_mutation string, nature_mutation string, "
    "valeur_fonciere double, code_departement string, code_commune string, id_parcelle string, "
    "code_type_local int, type_local string, surface_reelle_bati double"
)

EXPECTED = """code_geo,nb_ventes_appartement,nb_ventes_local,nb_ventes_maison,moy_prix_m2_appartement,moy_prix_m2_local,moy_prix_m2_maison,med_prix_m2_appartement,med_prix_m2_local,med_prix_m2_maison,echelle_geo,annee_mois
01,4,0,6,,,4000,,,3000,departement,2021-01
2A,1,,,2500,,,2500,,,departement,2021-01
01001,4,0,6,,,4000,,,3000,commune,2021-01
2A004,1,,,2500,,,2500,,,commune,2021-01
01001000AA,4,0,5,,,4000,,,3000,section,2021-01
2A004000AC,1,,,2500,,,2500,,,section,2021-01
all,5,2,6,2500,,4000,2500,,3000,nation,2021-01
2A,1,,,2502,,,2502,,,departement,2021-02
2A004,1,,,2502,,,2502,,,commune,2021-02
2A004000AC,1,,,2502,,,2502,,,section,2021-02
all,1,0,0,2502,,,2502,,,nation,2021-02
2A,,,3,,,1500,,,1500,departement,2021-03
2A004,,,3,,,1500,,,1500,commune,2021-03
2A004000AC,,,2,,,1000,,,1000,section,2021-03
all,0,0,3,,,1500,,,1500,nation,2021-03
""" + "".join(f"all,0,0,0,,,,,,,nation,2021-{m:02d}\n" for m in range(4, 13))


def transfers(spark):
    def as_float(v):
        return None if v is None else float(v)

    data = [(i, 2021, *r[:3], as_float(r[3]), *r[4:9], as_float(r[9])) for i, r in enumerate(ROWS)]
    return spark.createDataFrame(data, SCHEMA)


def expected_rows():
    out = []
    for rec in csv.DictReader(io.StringIO(EXPECTED)):
        row = []
        for c in REPORT_COLUMNS:
            v = rec[c]
            if c.startswith(("nb_", "moy_", "med_")):
                v = None if v == "" else float(v)
            row.append(v)
        out.append(row)
    import pandas as pd

    return rows_of(pd.DataFrame(out, columns=list(REPORT_COLUMNS)), REPORT_COLUMNS)


def test_golden_report(spark):
    got = R.monthly_report(transfers(spark)).toPandas()
    for c in REPORT_COLUMNS:
        if c.startswith("nb_"):
            got[c] = got[c].astype("float64")
    assert rows_of(got, REPORT_COLUMNS) == expected_rows()


def test_golden_funnel_and_pricing(spark):
    t = transfers(spark)
    summary = S.sale_summary(S.sale_rows(t))
    funnel = S.sale_funnel(summary, R.transfer_years(t)).collect()
    assert [(r.n_sale_rows, r.n_after_exclusion, r.n_first_rows) for r in funnel] == [(19, 15, 13)]
    priced = {r.id_mutation: r.prix_m2 for r in S.priced_from_summary(summary).collect()}
    assert priced == {
        "2021-1": 2000.0,
        "2021-2": 3000.0,
        "2021-3": 7000.0,
        "2021-5": 3000.0,
        "2021-8": 2500.5,
        "2021-10": 2501.5,
        "2021-12": 1000.0,
        "2021-13": 2000.0,
    }


def test_golden_report_order(spark):
    ordered = [tuple(r) for r in R.report_order(R.monthly_report(transfers(spark))).select("annee_mois", "echelle_geo", "code_geo").collect()]
    expected = [(r["annee_mois"], r["echelle_geo"], r["code_geo"]) for r in csv.DictReader(io.StringIO(EXPECTED))]
    assert ordered == expected
