import pytest
from pyspark.sql import functions as F


def test_wide_models_are_as_long_as_the_vocabulary(spark):
    """The regression leaves out unused hash places and is the one that all places give."""
    from relevo.operators import relevance as RV
    rows = [("c", f"c-{i}", ["post", f"w{i % 7}", "topic" if i % 2 else "other"], float(i % 2)) for i in range(40)]
    df = spark.createDataFrame(rows, "collection_id string, id string, words array<string>, label double")
    model = RV.fit_single(df, reg=0.01).pipelines["c"].stages[-1]
    plain = RV.relevance_pipeline(RV.DEFAULT_WIDTH, 0.01).fit(df).stages[-1]
    assert model.numFeatures == 9
    assert model.intercept == pytest.approx(plain.intercept)
    assert sorted(model.coefficients.toArray())[-1] == pytest.approx(sorted(plain.coefficients.toArray())[-1])
    assert model.coefficients.numNonzeros() == plain.coefficients.numNonzeros()


def test_held_out_auc_beats_chance_on_planted_topic(spark):
    """A planted topic word separates the classes; held-out AUC must be high."""
    import random
    from relevo.operators import relevance as RV
    from relevo.operators.metrics import exact_auc
    rnd = random.Random(3)
    vocab = [f"w{i}" for i in range(40)]
    rows = []
    for i in range(400):
        label = float(i % 2)
        words = rnd.sample(vocab, 6) + (["topic"] if label and rnd.random() < 0.9 else [])
        rows.append(("c", f"c-{i}", words, label))
    df = spark.createDataFrame(rows, "collection_id string, id string, words array<string>, label double")
    held = F.substring("id", -1, 1).isin("3", "4")
    train, test = df.where(~held), df.where(held)
    models = RV.tune(train)
    scored = RV.score(models, test.select("collection_id", "id", "words")).join(
        test.select("id", "label"), "id")
    auc = exact_auc(scored, ["collection_id"]).first()["auc"]
    assert auc > 0.85
