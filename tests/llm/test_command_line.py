"""Tests for the corpus query CLI."""

from tickertone.llm.__main__ import main


def test_runs_query_and_writes_output(spark, sample_data, tmp_path):
    main(["embedding_groups", sample_data, str(tmp_path / "groups")])
    output_df = spark.read.parquet(str(tmp_path / "groups"))
    assert output_df.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert (
        output_df.count()
        == spark.read.parquet(f"{sample_data}/embeddings.parquet").count()
    )
