import pytest

from vecspark.llm import task_files


def test_failed_attempt_preserves_committed_file_and_leaves_no_temp_files(tmp_path):
    path = tmp_path / "shard.bin"
    with task_files.create(str(path)) as stream:
        stream.write(b"whole")
    with pytest.raises(RuntimeError), task_files.create(str(path)) as stream:
        stream.write(b"wh")
        raise RuntimeError
    assert list(tmp_path.iterdir()) == [path] and path.read_bytes() == b"whole"


def test_concurrent_attempts_write_to_hidden_files_until_commit(tmp_path):
    path = tmp_path / "shard.bin"
    with task_files.create(str(path)) as first, task_files.create(
        f"file:{path}"
    ) as second:
        first.write(b"whole")
        second.write(b"whole")
        assert [file.name[0] for file in tmp_path.iterdir()] == [".", "."]
    assert list(tmp_path.iterdir()) == [path] and path.read_bytes() == b"whole"
