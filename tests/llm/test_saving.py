import numpy as np
import pytest
from pyspark.errors import AnalysisException

from skyledger.llm.language import Profiles, identify_languages, train_profiles
from skyledger.llm.saving import load_model, save_model
from skyledger.llm.text_model import NUM_FEATURES, TextModel
from skyledger.llm.vector_index import VectorIndex, build_index
from skyledger.llm.vector_search import search
from tests.building import collect_row_counts
from tests.llm.building import document, make_documents, prose, table


def test_text_model_round_trips_and_cannot_be_overwritten(spark, tmp_path):
    model = TextModel(np.linspace(-1, 1, NUM_FEATURES), 0.3)
    model_dir = str(tmp_path / "model [1]")
    save_model(spark, model, model_dir)
    with pytest.raises(AnalysisException):
        save_model(spark, TextModel(np.zeros(NUM_FEATURES), 0.5), model_dir)
    loaded_model = load_model(spark, TextModel, model_dir)
    assert (list(loaded_model.weights), loaded_model.base_rate) == (
        list(model.weights),
        0.3,
    )


def test_loaded_profiles_predict_same_languages(spark, tmp_path):
    documents_df = make_documents(
        spark, [document(1, prose(1)), document(2, prose(2, letters="xyzü"), "dé")]
    )
    profiles = train_profiles(documents_df)
    save_model(spark, profiles, str(tmp_path))
    loaded_profiles = load_model(spark, Profiles, str(tmp_path))
    assert collect_row_counts(
        identify_languages(documents_df, loaded_profiles)
    ) == collect_row_counts(identify_languages(documents_df, profiles))


def test_loaded_index_searches_segments_from_saved_path(spark, tmp_path):
    embeddings_df = table(
        spark,
        [(i, [1, i * i]) for i in range(30)],
        "vec_id long, embedding array<float>",
    )
    save_model(spark, build_index(embeddings_df), str(tmp_path))
    loaded_index = load_model(spark, VectorIndex, str(tmp_path))
    assert all(str(tmp_path) in file for file in loaded_index.segments.inputFiles())
    neighbours_df = search(
        loaded_index, embeddings_df.filter("vec_id = 3"), k=2, probes=5
    )
    assert collect_row_counts(neighbours_df, "rank", "vec_id", "score") == {
        (1, 2, 5.0): 1,
        (2, 4, 7.0): 1,
    }
