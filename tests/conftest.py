from tests.support.fixtures import awkward_data, empty_data, sample_data, spark

__all__ = ["awkward_data", "empty_data", "sample_data", "spark"]
