"""Edge-case tests for each audit and report, using small inputs and hand-computed expected results."""

from datetime import UTC, date, datetime, timedelta

from enrollsync import audits, plans, reports
from tests.support import (
    BEFORE_WATERMARK,
    HOUR,
    WATERMARK_MS,
    POLL_TIMES,
    to_multiset,
    make_course,
    make_course_detail,
    enrollment,
    make_event,
    options,
    make_reply,
    result,
    rows,
    make_user,
    make_user_detail,
)

ONE_DAY = timedelta(days=1)
ONE_MICROSECOND = timedelta(microseconds=1)


def to_epoch_string(dt: datetime) -> str:
    return str(int(dt.timestamp()))


def contacts(*id_pairs):
    return [{"lms_user_id": id, "crm_contact_id": crm_id} for id, crm_id in id_pairs]


def instances(*id_triples):
    return [
        dict(zip(("lms_user_id", "lms_course_id", "crm_instance_id"), ids))
        for ids in id_triples
    ]


def test_completion_reports(spark, landing):
    def make_completed_enrollment(id, seconds, completed_at):
        return enrollment(
            id,
            "140",
            "Completed",
            total_time_seconds=seconds,
            completed_on_timestamp=completed_at,
            name=f"C{id}",
        )

    landing.add(
        user_details=[
            make_user_detail(
                0,
                1,
                [
                    make_completed_enrollment(5, "10", "7"),
                    make_completed_enrollment(6, None, None),
                    make_completed_enrollment(4, "1", "7"),
                ],
            ),
            make_user_detail(
                1,
                2,
                [
                    enrollment(
                        5,
                        "0",
                        "completed",
                        total_time_seconds="15",
                        completed_on_timestamp="9",
                    )
                ],
            ),
            make_user_detail(2, 3, [enrollment(5, role="instructor")]),
        ]
    )
    assert rows(reports.course_completion_report(spark, landing.path)) == to_multiset(
        (4, 1, 1, 1.0, 140.0, 1.0, 7000),
        (5, 2, 1, 0.5, 70.0, 12.5, 7000),
        (6, 1, 1, 1.0, 140.0, None, None),
    )
    assert rows(reports.learner_transcripts(spark, landing.path)) == to_multiset(
        (1, 3, 3, 11, "6,4,5", "C5", 7000), (2, 1, 0, 15, "", None, None)
    )
    assert rows(reports.co_enrolled_courses(spark, landing.path, top=1)) == to_multiset(
        (4, 1, 5, 1, 0.5), (5, 1, 4, 1, 0.5), (6, 1, 4, 1, 1.0)
    )


def test_funnel_ignores_event_order_and_counts_only_roster_users(spark, landing):
    landing.add(
        course_details=[
            make_course_detail(5, [1, 2, 2], [8, 9]),
            make_course_detail(5, [3], [7]),
        ],
        unit_timeline=[
            make_event(8, 1, None),
            make_event(7, 1, POLL_TIMES[3]),
            make_event(8, 2),
            make_event(7, 99),
        ],
    )
    assert rows(reports.course_unit_funnel(spark, landing.path)) == to_multiset(
        (5, 1, 7, 3, 1, 1), (5, 2, 8, 3, 2, 1), (5, 3, 9, 3, 0, 0)
    )


def test_deadline_status_and_cohort_rollup(spark, landing):
    deadline = POLL_TIMES[0]
    landing.add(
        course_list=[
            make_course(0, 5, "A-1", custom_field_6=to_epoch_string(deadline)),
            make_course(1, 6, "B-1", custom_field_6=to_epoch_string(POLL_TIMES[3])),
        ],
        course_details=[
            make_course_detail(5, [1, 2, 3, 4], [7]),
            make_course_detail(6, [], [8]),
        ],
        user_details=[
            *(
                make_user_detail(id, id, [enrollment(5)], custom_field_4=name)
                for id, name in enumerate([None, "", "x"], 1)
            ),
            make_user_detail(
                4,
                4,
                [
                    enrollment(5),
                    enrollment(6, status="Completed", total_time_seconds="3"),
                ],
            ),
        ],
        unit_timeline=[
            make_event(7, 1, deadline + 999 * ONE_MICROSECOND),
            make_event(7, 2, deadline + 1000 * ONE_MICROSECOND),
            make_event(7, 3, None),
        ],
    )
    status_df = reports.assignment_deadline_status(spark, landing.path)
    assert rows(
        status_df, "lms_user_id", "lms_course_id", "deadline_status"
    ) == to_multiset(
        (1, 5, "on_time"),
        (2, 5, "late"),
        (3, 5, "undated"),
        (4, 5, "overdue"),
        (4, 6, "open"),
    )
    assert rows(reports.template_cohort_rollup(spark, landing.path)) == to_multiset(
        ("cohort", "A", "", 3, 3, 1, 0, 2, 0),
        ("cohort", "A", "x", 1, 1, 1, 0, 1, 0),
        ("cohort", "B", "", 1, 1, 1, 1, 0, 3),
        ("template", "A", "", 4, 4, 1, 0, 3, 0),
        ("template", "B", "", 1, 1, 1, 1, 0, 3),
        ("all", "", "", 5, 4, 2, 1, 3, 3),
    )


def test_sessions_exactly_one_hour_apart_do_not_conflict(spark, landing):
    session_times = {4: "12:00:00", 5: "12:00:00", 3: "12:59:59", 6: "13:59:59"}
    landing.add(
        user_list=[make_user(0, 1)],
        course_list=[
            make_course(id, id, custom_field_5=f"2024-07-01 {time}")
            for id, time in session_times.items()
        ],
        user_details=[
            make_user_detail(
                0, 1, [enrollment(id, role="instructor") for id in session_times]
            )
        ],
    )
    conflicts_df = reports.live_session_clashes(spark, landing.path)
    assert rows(
        conflicts_df, "first_course_id", "second_course_id", "gap_ms"
    ) == to_multiset((4, 5, 0), (4, 3, 3599000), (5, 3, 3599000))


def test_learner_idle_for_exactly_thirty_days_is_not_stalled(spark, landing):
    now = POLL_TIMES[3]
    landing.add(
        user_details=[make_user_detail(id, id, [enrollment(5)]) for id in (1, 2, 3)],
        course_details=[make_course_detail(5, assignments=[7])],
        unit_timeline=[
            make_event(7, 1, now - 30 * ONE_DAY),
            make_event(7, 2, now - 30 * ONE_DAY - ONE_MICROSECOND),
            make_event(7, 3, now + ONE_MICROSECOND),
        ],
        contact_history=contacts((2, 72)),
    )
    assert rows(reports.stalled_learners(spark, landing.path)) == to_multiset(
        (2, 5, 0, now - 30 * ONE_DAY - ONE_MICROSECOND, 30, 72),
        (3, 5, 0, None, None, None),
    )


def test_retention_weeks_start_on_monday_utc(spark, landing):
    monday = datetime(2024, 11, 4, tzinfo=UTC)
    visits = [
        (1, monday - ONE_MICROSECOND),
        (1, monday),
        (2, monday - 7 * ONE_DAY),
        (3, monday),
        (3, monday + 14 * ONE_DAY),
        (4, None),
    ]
    landing.add(
        unit_timeline=[make_event(7, id, event_time) for id, event_time in visits * 2]
    )
    assert rows(reports.weekly_learner_retention(spark, landing.path)) == to_multiset(
        (date(2024, 10, 28), 0, 2, 2, 1.0),
        (date(2024, 10, 28), 1, 1, 2, 0.5),
        (date(2024, 11, 4), 0, 1, 1, 1.0),
        (date(2024, 11, 4), 2, 1, 1, 1.0),
    )


def test_detects_user_changes_between_polls(spark, landing):
    landing.add(
        user_list=[
            *(make_user(poll, 2, poll=poll) for poll in range(4)),
            make_user(10, 1, "1", email=None),
            make_user(11, 1, "1", poll=1, email="overwritten"),
            make_user(12, 1, to_epoch_string(POLL_TIMES[0]), poll=1, email=""),
            make_user(13, 1, to_epoch_string(POLL_TIMES[2] + HOUR), poll=3, email=None),
        ]
    )
    versions_df = audits.user_version_history(spark, landing.path).filter(
        "lms_user_id = 1"
    )
    assert rows(
        versions_df, "version", "email", "valid_from", "valid_to"
    ) == to_multiset(
        (1, None, POLL_TIMES[0], POLL_TIMES[1]),
        (2, "", POLL_TIMES[1], POLL_TIMES[3]),
        (3, None, POLL_TIMES[3], None),
    )
    assert rows(
        audits.poll_differences(spark, landing.path),
        "polled_at",
        "change",
        "changed_fields",
    ) == to_multiset(
        (POLL_TIMES[1], "changed", "email,last_updated_timestamp"),
        (POLL_TIMES[2], "removed", ""),
        (POLL_TIMES[3], "added", ""),
    )
    assert rows(audits.missed_user_changes(spark, landing.path)) == to_multiset(
        (1, POLL_TIMES[1], "changed", POLL_TIMES[0].timestamp() * 1000, POLL_TIMES[3])
    )


def test_timestamp_only_course_update_is_redundant(spark, landing):
    landing.add(
        course_list=[
            *(
                make_course(poll, 5, stamp=str(poll), poll=poll, custom_field_3="")
                for poll in (0, 1)
            ),
            *(
                make_course(2 + poll, 6, poll=poll, custom_field_7=str(poll))
                for poll in (0, 1)
            ),
            make_course(4, 7, poll=1),
        ],
        course_details=[
            make_course_detail(5, [1, 2]),
            make_course_detail(5, [2, 3], poll=1),
            make_course_detail(5, [4], poll=2),
        ],
    )
    assert rows(audits.redundant_course_updates(spark, landing.path)) == to_multiset(
        (POLL_TIMES[1], 2, 1, 3)
    )


def test_association_audits_reflect_new_crm_ids(spark, landing):
    landing.add(
        contact_history=contacts((1, 71), (2, None)),
        course_history=[{"lms_course_id": 5, "crm_course_id": 71}],
        instance_history=instances((1, 5, 91), (2, 5, 92), (2, 6, 93), (3, 6, None)),
        crm_replies=[
            make_reply(
                4,
                "contacts",
                {"results": [result(81, 1), result(81, 2), result(71, 2)]},
            )
        ],
    )
    assert rows(
        audits.association_changes(spark, landing.path), "change", "from_id", "to_id"
    ) == to_multiset(("remove", 71, 91), ("add", 81, 91))
    assert rows(audits.unlinked_instances(spark, landing.path)) == to_multiset(
        (2, 5, 92, None, 71, "contact"), (2, 6, 93, None, None, "both")
    )
    assert rows(
        audits.crm_id_clashes(spark, landing.path).drop("object_type")
    ) == to_multiset(
        (71, "1", True, None, True, 2),
        (71, "2", False, 4, False, 2),
        (81, "1", False, 4, True, 2),
        (81, "2", False, 4, False, 2),
    )


def test_unfetched_enrollments_are_not_reconciled(spark, landing):
    landing.add(
        user_list=[make_user(0, 3), make_user(1, 1, poll=1), make_user(2, 2, poll=1)],
        user_details=[
            make_user_detail(0, 1, [enrollment(5)]),
            make_user_detail(1, 1, [enrollment(6)]),
            make_user_detail(2, 2, None),
        ],
        contact_history=contacts((1, 71), (2, None), (3, 73)),
        instance_history=instances((1, 5, 91), (2, 5, 92), (3, 5, 93)),
    )
    assert rows(
        audits.reconcile_with_crm(spark, landing.path).drop("object_type")
    ) == to_multiset(
        ("2", "missing_in_crm", None),
        ("3", "gone_from_lms", 73),
        ("1:6", "missing_in_crm", None),
        ("1:5", "gone_from_lms", 91),
        ("3:5", "gone_from_lms", 93),
    )


def test_only_latest_fetched_rosters_are_compared(spark, landing):
    landing.add(
        course_details=[
            make_course_detail(5, [1]),
            make_course_detail(5, [2, 9], poll=1),
            make_course_detail(5, [3], poll=1),
        ],
        user_details=[
            make_user_detail(
                id, id, [enrollment(5), enrollment(6)] if id != 2 else None
            )
            for id in (1, 2, 3)
        ],
    )
    assert rows(audits.roster_mismatches(spark, landing.path)) == to_multiset(
        (5, 1, "enrollments", POLL_TIMES[1], POLL_TIMES[0]),
        (5, 2, "roster", POLL_TIMES[1], POLL_TIMES[0]),
    )


def test_detects_duplicate_contacts_and_invalid_emails(spark, landing):
    accounts = [
        ("a@x.example", "one"),
        (" A@X.example", "two"),
        ("", "TWO "),
        ("", "a@x.example"),
    ]
    accounts += [("é@x", None), ("É@x", None)]
    landing.add(
        user_list=[
            make_user(id, id, email=email, login=login)
            for id, (email, login) in enumerate(accounts, 1)
        ]
    )
    assert rows(audits.duplicate_contact_groups(spark, landing.path)) == to_multiset(
        (1, 1, 3), (2, 1, 3), (3, 1, 3)
    )
    assert rows(
        audits.invalid_contact_emails(spark, landing.path),
        "lms_user_id",
        "problem",
        "repaired",
    ) == to_multiset(
        (2, "white_space", "A@X.example"), (5, "domain", None), (6, "domain", None)
    )


def test_template_audits(spark, landing):
    landing.add(
        template_property=[
            options("courses", ("A", "abcdefg"), ("B", "ABCDEF"), ("C", "ab")),
            options("instances", ("A", "abcdefg"), ("B", "other"), ("D", "d")),
        ],
        course_list=[
            make_course(0, 1, "E-T", "ab (Template)"),
            make_course(1, 2, "E-T", "ABCDEF"),
            make_course(2, 3, "7A-1"),
        ],
    )
    assert rows(
        audits.template_drift(spark, landing.path).drop(
            "course_label", "instance_label"
        )
    ) == to_multiset(
        ("A", 0, 1, "in_step"),
        ("B", 0, 0, "label_differs"),
        ("C", 0, 0, "courses_only"),
        ("D", 0, 0, "instances_only"),
        ("E", 2, 0, "unlisted"),
    )
    assert rows(audits.template_families(spark, landing.path)) == to_multiset(
        ("A", "A", 1, 1, True),
        ("B", "B", 3, 2, True),
        ("C", "B", 3, 2, True),
        ("E", "B", 3, 2, False),
    )
    assert rows(audits.similar_template_labels(spark, landing.path)) == to_multiset(
        ("A", "B", 0.8)
    )


def test_unparseable_crm_error_fields_default_to_none(spark, landing):
    errors_json = (
        '[{"error":"E","name":"email"},{"error":"E","name":"email"},{"name":[]}]'
    )
    body_with_errors = {"category": "{X", "message": f"Bad: {errors_json}"}
    bodies = [
        body_with_errors,
        {"category": {"a": 1}},
        '{"category":"CUT"',
        '{"category":"MORE"},"k":1',
        {"category": None},
    ]
    landing.add(
        crm_replies=[
            make_reply(ack, "contacts", body, 400) for ack, body in enumerate(bodies)
        ]
        * 2
    )
    summary_df = audits.crm_refusal_summary(spark, landing.path)
    assert rows(
        summary_df, "category", "error_code", "property", "replies"
    ) == to_multiset(
        ("{X", "E", "email", 1), ("{X", "none", "none", 1), ("none", "none", "none", 4)
    )


def test_missed_progress_includes_only_activity_strictly_after_watermark(
    spark, landing
):
    watermark = datetime.fromtimestamp(WATERMARK_MS / 1000, UTC)
    landing.add(
        time_tracking=[{"last_modified_time": WATERMARK_MS}],
        course_list=[make_course(0, 5), make_course(1, 6, stamp=BEFORE_WATERMARK)],
        course_details=[
            make_course_detail(5, [1], [7]),
            make_course_detail(6, [1, 2], [7]),
        ],
        user_details=[
            make_user_detail(1, 1, [enrollment(5), enrollment(6)]),
            make_user_detail(
                2,
                2,
                [
                    enrollment(
                        5, completed_on_timestamp=to_epoch_string(watermark + HOUR)
                    )
                ],
            ),
            make_user_detail(
                3, 3, [enrollment(6, completed_on_timestamp=to_epoch_string(watermark))]
            ),
        ],
        unit_timeline=[
            *[make_event(7, 1, watermark + ONE_MICROSECOND)] * 2,
            make_event(7, 1, watermark + ONE_MICROSECOND, "viewed"),
            make_event(7, 3, watermark),
            make_event(7, 3, None),
        ],
        instance_history=instances((1, 6, 91)),
    )
    assert rows(audits.missed_progress(spark, landing.path)) == to_multiset(
        (1, 6, "course_not_staged", False, 2, 91),
        (2, 5, "user_not_affected", True, 0, None),
    )
    assert rows(
        plans.scan_unit_timeline(spark, landing.path, event_type="viewed"),
        "lms_user_id",
    ) == to_multiset((1,))
