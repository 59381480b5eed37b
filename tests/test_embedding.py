import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from rackrank.operators.frames import literal_frame
from rackrank.operators.inference import embed
from rackrank.plans.articles import with_padded_ids
from rackrank.sources.csv_files import write_csv
from rackrank.sources.image_folder import write_image_folder
from rackrank.sources.tables import read_table
from tests.support import read_table_rows


def make_length_encoder_loader():
    """Return a loader for a stub encoder that outputs each input's length and batch size."""
    return lambda: lambda batch: np.array([[len(item), len(batch)] for item in batch])


def make_small_embedding_options() -> dict:
    encoders = {
        "image_encoder": make_length_encoder_loader(),
        "text_encoder": make_length_encoder_loader(),
    }
    return {**encoders, "placeholder": lambda: b"?" * 999, "width": 2, "batch_size": 1}


def list_shard_files(directory) -> dict[str, set[str]]:
    return {
        shard.name: {file.name for file in shard.iterdir()}
        for shard in directory.glob("shard_*")
    }


def test_embed_preserves_row_alignment_across_batches_and_nulls(spark):
    texts = ["a", None, "bb", "", None, "dddd"]
    df = literal_frame(spark, zip(texts), "text string").coalesce(1)
    vectors = df.select(
        embed(col("text"), make_length_encoder_loader(), batch_size=3)
    ).collect()
    assert [row[0] for row in vectors] == [[1, 3], None, [2, 3], [0, 3], None, [4, 1]]


def test_embed_raises_when_encoder_drops_rows(spark):
    df = literal_frame(spark, [("a",), ("b",)], "text string").coalesce(1)
    with pytest.raises(Exception, match="for 2 inputs"):
        df.select(embed(col("text"), lambda: lambda _: [[1.0]])).collect()


@pytest.fixture(scope="module")
def as_files(spark, awkward, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("as files")
    write_csv(
        with_padded_ids(read_table(spark, awkward, "articles")),
        f"{output_dir}/articles.csv",
    )
    write_image_folder(read_table(spark, awkward, "article_images"), str(output_dir))
    return str(output_dir)


def test_write_image_folder_rejects_path_traversal(spark, tmp_path):
    images_df = literal_frame(
        spark, [("../out.jpg", b"x")], "image_path string, image_bytes binary"
    )
    with pytest.raises(Exception, match="outside the photo folder"):
        write_image_folder(images_df, str(tmp_path / "photos"))
