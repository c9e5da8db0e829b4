from quarry.sources import http


def test_retries_double_the_timeout_and_accept_only_200():
    calls = []

    def transport(method, url, body, timeout):
        calls.append(timeout)
        if len(calls) < 3:
            raise TimeoutError("made-up timeout for the test")
        return (503, "busy") if len(calls) == 3 else (200, "ok")

    status, body, attempts, error = http.fetch_with_retries("http://x.example/1", transport, attempts=5, timeout=1.0,
                                                            sleep=lambda s: None)
    assert (status, body, attempts, error) == (200, "ok", 4, None)
    assert calls == [1.0, 2.0, 4.0, 8.0]


def test_gives_up_after_the_budget():
    status, body, attempts, error = http.fetch_with_retries(
        "http://x.example/2", lambda m, u, b, t: (404, "missing"), attempts=5, sleep=lambda s: None)
    assert (status, body, attempts, error) == (404, None, 5, "status 404")


def test_fetch_json_on_executors(spark):
    # Made-up responses for the test: id 1 answers with JSON, id 2 fails every time.
    def transport(method, url, body, timeout):
        return (200, '{"rates": {"MRU": 40.5}}') if url.endswith("/1") else (500, "error")

    urls = spark.createDataFrame([(1, "http://r.example/1"), (2, "http://r.example/2")], "id long, url string")
    out = http.fetch_json(urls, "rates map<string, double>", transport=transport, attempts=2, backoff=(0.0, 0.0))
    got = {r["id"]: (r["status"], r["data"]["rates"]["MRU"] if r["data"] else None, r["attempts"]) for r in out.collect()}
    assert got == {1: (200, 40.5, 1), 2: (500, None, 2)}
