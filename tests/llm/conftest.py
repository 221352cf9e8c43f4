import pytest

from tests.llm.corpus import odd_documents, write_table


@pytest.fixture(autouse=True)
def few_partitions(setting):
    setting("spark.sql.shuffle.partitions", 4)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus") / "odd rows"
    labels = [(1, 1, 0), (1, 1, 0), (2, 1, 0), (2, 1, 1), (3, None, None), (4, 1, 0)]
    labels += [(20, 0, 0), (None, 1, 0), (99, 1, 1)]
    write_table(data_dir, labels, "labels")
    return write_table(data_dir, odd_documents())


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    write_table(data_dir, [], "labels", parts=1)
    write_table(data_dir, [], "embeddings", parts=1)
    write_table(data_dir, [], "conversations", parts=1)
    return write_table(data_dir, [], parts=1)
