from enrollsync import plans
from enrollsync.model import ENTITIES
from enrollsync.sinks.tables import OutputFolder
from tests import brute_force
from tests.support import (
    BEFORE_WATERMARK,
    WATERMARK_MS,
    to_multiset,
    make_course,
    make_course_detail,
    enrollment,
    make_event,
    options,
    records,
    rows,
    make_user,
    make_user_detail,
)


def test_stages_eligible_records_and_quarantines_invalid_rows(spark, landing, tmp_path):
    landing.add(
        time_tracking=[
            {"last_modified_time": WATERMARK_MS - 1},
            {"last_modified_time": WATERMARK_MS},
        ],
        user_list=[
            make_user(0, 1, str(WATERMARK_MS // 1000)),
            make_user(1, 2),
            make_user(2, 2, login=None),
            make_user(3, 2, BEFORE_WATERMARK),
            make_user(4, 3, "?"),
        ],
        course_list=[
            make_course(0, 10, stamp=BEFORE_WATERMARK, custom_field_7=""),
            make_course(1, 11, stamp=BEFORE_WATERMARK),
        ],
        course_details=[
            make_course_detail(10, users=[1, 4], assignments=[100, 101]),
            make_course_detail(11, users=[2, 5]),
        ],
        user_details=[
            make_user_detail(0, 1, [enrollment(10, name="R&amp;D")], first_name=None),
            make_user_detail(1, 2, [enrollment(11)]),
            make_user_detail(2, 4, [enrollment(10), enrollment(10, "80%")]),
            make_user_detail(3, 5, [enrollment(10)]),
        ],
        unit_timeline=[
            make_event(101, 1),
            make_event(101, 1),
            make_event(100, 4, kind="unitprogress_viewed"),
        ],
    )
    plans.refresh_staging(spark, landing.path, str(tmp_path / "state"))

    state = OutputFolder(spark, tmp_path / "state")
    assert rows(
        state.table("staging/contacts").read(), "lms_user_id", "login"
    ) == to_multiset((2, None))
    assert rows(state.table("staging/courses").read(), "lms_course_id") == to_multiset(
        (10,)
    )
    assert rows(
        state.table("staging/instances").read(),
        "lms_user_id",
        "instance_name",
        "course_name",
        "assignment_complete",
    ) == to_multiset(
        (1, "Lee None: R&D", "R&amp;D", "Yes"), (4, "Lee Ann: Leading", "Leading", "No")
    )
    assert rows(
        state.quarantine("contacts").read(), "src_ord", "reason"
    ) == to_multiset((4, "bad_stamp"))
    [invalid_enrollment] = records(state.quarantine("instances").read())
    assert (
        invalid_enrollment["src_ord"],
        invalid_enrollment["position"],
        invalid_enrollment["reason"],
    ) == (2, 1, "bad_number")
    assert '"completion_percentage":"80%"' in invalid_enrollment["raw"]


def test_refresh_without_eligible_records_empties_staging_tables(
    spark, sample, landing, tmp_path
):
    plans.refresh_staging(spark, sample.path, str(tmp_path / "state"))
    counts_df = plans.refresh_staging(spark, landing.path, str(tmp_path / "state"))
    assert [row["row_count"] for row in records(counts_df)] == [0] * 5
    for entity in ENTITIES:
        staged_df = (
            OutputFolder(spark, tmp_path / "state")
            .table(f"staging/{entity.object_type}")
            .read()
        )
        assert (tuple(staged_df.columns), staged_df.count()) == (entity.properties, 0)


def test_staged_instances_match_reference(spark, sample):
    assert rows(plans.stage_instances(spark, sample.path)) == rows(
        brute_force.instances(sample)
    )


def test_instance_names_match_reference(spark, sample):
    latest_enrollments = records(sample.defined("winning_enrollments"))
    expected = [
        (row["lms_user_id"], row["lms_course_id"], brute_force.display_name(row))
        for row in latest_enrollments
    ]
    assert rows(plans.name_instances(spark, sample.path)) == to_multiset(*expected)


def test_splits_instances_into_creates_and_updates_by_id_history(spark, sample):
    history = {
        (user_id, course_id): crm_id
        for user_id, course_id, crm_id in rows(sample.read("instance_history"))
    }
    staged = {
        (row["lms_user_id"], row["lms_course_id"]): row
        for row in brute_force.instances(sample)
    }
    expected_creates = [row for key, row in staged.items() if history.get(key) is None]
    expected_updates = [
        {**row, "crm_instance_id": history[key]}
        for key, row in staged.items()
        if key in history
    ]
    assert rows(
        plans.instances_to_create(spark, sample.path), *expected_creates[0]
    ) == rows(expected_creates)
    assert rows(
        plans.instances_to_update(spark, sample.path), *expected_updates[0]
    ) == rows(expected_updates)


def test_templates_resolve_in_list_order(spark, landing):
    cases = [
        ("A-1", "x", "unknown_code", "A", None),
        ("A-T", "x (Template)", "added", "A", "A"),
        ("B-T", "x (Template)", "known_label", "A", "A"),
        ("B-T", "y (Template)", "added", "B", "B"),
        ("A-2", "x", "known_code", "A", "A"),
        ("OLD-T", "w (Template)", "known_code", "OLD", "OLD"),
        ("C-T", "z (Template)", "known_label", "OLD2", "OLD2"),
    ]
    landing.add(
        template_property=[
            options(
                "courses", ("OLD", "gone"), ("OLD2", "z"), (None, "y"), ("OLD", "z")
            )
        ],
        course_list=[
            make_course(index, index, code, name)
            for index, (code, name, *_) in enumerate(cases)
        ],
    )
    expected = [
        (index, index, *outcome) for index, (_, _, *outcome) in enumerate(cases)
    ]
    assert rows(plans.resolve_course_templates(spark, landing.path)) == to_multiset(
        *expected
    )


def test_published_options_are_not_sent_again(spark, landing, tmp_path):
    landing.add(
        course_list=[make_course(5, 1, "B-T", "b"), make_course(9, 2, "A-T", 'say "a"')]
    )
    output_dirs = str(tmp_path / "state"), str(tmp_path / "outbox")
    first_run_df = plans.publish_template_options(spark, landing.path, *output_dirs)
    assert rows(first_run_df.filter("value = 'A'"), "payload") == {
        ('{"label":"say \\"a\\"","value":"A"}',): 2
    }

    landing.add(
        course_list=[make_course(1, 3, "C-T", "c"), make_course(2, 4, "D-T", "b")]
    )
    assert rows(
        plans.publish_template_options(spark, landing.path, *output_dirs), "value"
    ) == {("C",): 2}
    assert plans.publish_template_options(spark, landing.path, *output_dirs).isEmpty()
