"""Master names, on spellings made up for the test."""

from ledgerlens.operators import names as N


def test_spellings_are_united_under_the_commonest(spark):
    spellings = ["Straße 1", "Strasse 1", "Strasse 1", "Strasse  1", "Strasse 2", "Café", "Cafe", "", None]
    clean = spark.createDataFrame([(i, s, None) for i, s in enumerate(spellings)], "id long, client_name string, product string")
    master = N.name_master(clean)
    got = {r.name: (r.spellings, r.lines) for r in master.where("kind = 'client'").collect()}
    assert got == {
        "Strasse 1": (["Strasse  1", "Strasse 1", "Straße 1"], 4),
        "Strasse 2": (["Strasse 2"], 1),
        "Café": (["Café"], 1),
        "Cafe": (["Cafe"], 1),
        "": ([""], 1),
    }
    lines = {r.id: r.client_name for r in N.with_master_names(clean, master).collect()}
    assert [lines[i] for i in range(9)] == ["Strasse 1"] * 4 + ["Strasse 2", "Café", "Cafe", "", None]
    assert N.name_master(clean.limit(0)).count() == 0
