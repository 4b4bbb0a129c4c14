"""The command-line runner lists the jobs that take a folder and return a DataFrame."""

from __future__ import annotations

from shelfwise.__main__ import jobs, main


def test_job_list_holds_jobs_not_helpers():
    names = set(jobs())
    for job in ("count_editions_per_work", "validate_catalog", "ingest_catalog", "stream_ingest_responses", "restore_catalog_dump", "author_bibliography"):
        assert job in names
    for helper in ("prepare", "response_stream", "middle_request", "decode_script", "stage_documents"):
        assert helper not in names


def test_list_prints_every_job(capsys):
    main(["--list"])
    printed = capsys.readouterr().out.split()
    assert printed == sorted(jobs())
