from terrastat.operators import municipalities


def test_successive_mergers(spark):
    """Made-up codes: A joins B, B joins C, C is renamed D; E keeps its code beside a stray parcel."""
    a, b, c, d, e = "0100A", "0100B", "0100C", "0100D", "0100E"
    rows = [
        # year, order, code in force, parcel
        (2018, 1, a, a + "000AA0001"), (2018, 2, b, b + "000AA0001"), (2018, 3, c, c + "000AA0001"), (2018, 9, e, e + "000AA0001"),
        (2019, 1, b, a + "000AA0001"), (2020, 1, c, b + "000AA0001"), (2021, 1, d, c + "000AA0001"),
        (2019, 5, b, e + "000AA0001"), (2020, 5, e, e + "000AA0001"), (2020, 6, e, None), (2021, 7, d, "01"),
        (2018, 4, b, "0100Z" + "000AA0001"),
    ]
    table = spark.createDataFrame(rows, "source_year int, row_ord long, code_commune string, id_parcelle string")
    found = {r.code_commune: r.code_actuel for r in municipalities.replaced_codes(table).collect()}
    assert found == {a: d, b: d, c: d, "0100Z": d}

    sold = [(y, 3, code, 1, "Maison", p) for y, code, p in ((2018, a, 10.0), (2018, c, 20.0), (2019, b, 35.0), (2021, d, 40.0), (2021, e, 7.0))]
    priced = spark.createDataFrame(sold, "source_year int, month int, code_commune string, code_type_local int, type_local string, prix_m2 double")
    series = municipalities.merged_prices(priced, municipalities.replaced_codes(table)).where(f"code_commune = '{d}'")
    assert {r.source_year: (r.n_priced, r.med_prix_m2, r.codes) for r in series.collect()} == {2018: (2, 15.0, [a, c]), 2019: (1, 35.0, [b]), 2021: (1, 40.0, [d])}
    assert municipalities.replaced_codes(table.limit(0)).count() == 0
