import json

from ridgeline.cli import main
from ridgeline.sources.predictions import read_original_layout, read_predictions_csv


def test_train_then_score_from_the_command_line(spark, sf001, scratch, capsys):
    model = f"{scratch}/model"
    assert main(["train", "--input", f"{sf001}/train_listings.parquet", "--model", model]) == 0
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert report["alpha"] == 506.0 and report["n_rows"] > 0
    assert main(["score", "--input", f"{sf001}/score_listings.parquet", "--model", model, "--output", f"{scratch}/p"]) == 0
    assert read_predictions_csv(spark, f"{scratch}/p").count() == 1080
    assert main(["score", "--input", f"{sf001}/score_listings.parquet", "--model", model,
                 "--output", f"{scratch}/o", "--layout", "original"]) == 0
    assert read_original_layout(spark, f"{scratch}/o").count() == 1080
