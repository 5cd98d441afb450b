"""Registry screens, sorting and paging on the landed registry."""

import os

import pytest

from ledgerlens.operators import screen as S


@pytest.fixture(scope="module")
def registry(spark, sf_dir):
    return spark.read.parquet(os.path.join(sf_dir, "registry.parquet"))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("label", list(S.SORT_LABELS))
def test_pages_follow_a_plain_sort(registry, label):
    column, falls = S.SORT_LABELS[label]
    table = registry.select("juristic_id", column).collect()
    known = sorted((r for r in table if r[1] is not None), key=lambda r: r[0])
    known.sort(key=lambda r: r[1], reverse=falls)
    ids = [r[0] for r in known + sorted(r for r in table if r[1] is None)]
    got = S.paginate_companies(registry, label, pages=3)
    assert rows(got) == [(i // 10 + 1, i + 1, juristic_id) for i, juristic_id in enumerate(ids[:30])]


def test_unknown_labels_match_nothing(spark, sf_dir, registry):
    labels = spark.read.parquet(os.path.join(sf_dir, "code_labels.parquet"))
    # "1" is the code of a status, but no label.
    assert registry.filter("status_code = '1'").count() > 0
    assert S.screen_matches(registry, labels, S.ScreenSpec(statuses=["1"])).count() == 0
    known = labels.filter("dimension = 'status' and code = '1'").first()["label"]
    both = S.screen_matches(registry, labels, S.ScreenSpec(statuses=["1", known])).count()
    assert both == registry.filter("status_code = '1'").count()


def test_resume_keeps_first_page(registry):
    out = S.paginate_companies(registry, "ชื่อนิติบุคคล", pages=5, resume_from=4)
    assert sorted({r.page for r in out.collect()}) == [1, 4, 5]


def test_pages_must_be_positive_or_all(registry):
    with pytest.raises(ValueError):
        S.paginate_companies(registry, None, pages=0)


def test_ranks_are_a_permutation(registry):
    ranked = S.sort_companies(registry, "กำไรสุทธิ")
    n = registry.count()
    assert sorted(r.rank for r in ranked.collect()) == list(range(1, n + 1))


def test_unknown_province_is_rejected(spark, sf_dir, registry):
    labels = spark.read.parquet(os.path.join(sf_dir, "code_labels.parquet"))
    spec = S.ScreenSpec(provinces=["ไม่มีจังหวัดนี้"])
    with pytest.raises(S.UnknownProvinceError):
        S.screen_matches(registry, labels, spec).count()
