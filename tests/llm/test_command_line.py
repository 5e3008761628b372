from brandweave.llm.__main__ import main
from brandweave.llm.queries import page_texts
from tests.support import rows


def test_save_option_writes_query_result(spark, odd, tmp_path):
    main(["page_texts", odd, "--save", str(tmp_path / "texts")])
    assert (
        rows(spark.read.parquet(str(tmp_path / "texts")))
        == rows(page_texts(spark, odd))
        != {}
    )
