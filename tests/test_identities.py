"""Check that entity resolution finds duplicate accounts and ignores name-only matches. All user data is synthetic."""

import random

from enrollsync.audits import identities, match_same_person
from enrollsync.session import materialize
from tests.support import to_multiset, enrollment, rows, make_user, make_user_detail


def test_finds_duplicate_accounts_and_ignores_name_only_matches(spark, landing):
    rng = random.Random(8)

    def random_name():
        return "".join(rng.choices("bcdfghklmnprstv", k=8))

    unrelated_users = {
        user_id: (random_name(), random_name(), f"s{user_id}@big.example")
        for user_id in range(1000, 2500)
    }
    candidate_users = {
        1: ("Zoë", "O'Quill", "zq@tiny.example"),
        2: (" ZOE", "OQuill", "zoe@tiny.example"),
        3: ("Oquill", "Zoe", "other@big.example"),
        4: ("Philip", "Marrow", "p.marrow+lms@first.example"),
        5: ("Phillip", "Marrow", "pmarrow@second.example"),
        6: ("Name", "Sake", "one@big.example"),
        7: ("Name", "Sake", "two@big.example"),
        8: ("Same", "Mail", "same@rare.example"),
        9: ("Same", "Mail", " SAME@rare.example"),
        10: (None, "", "x@nameless.example"),
        11: (None, "", "y@nameless.example"),
        12: ("Katrin", "Holmberg", "kh@small.example"),
        13: ("Katrin", "Homlberg", "katrin@small.example"),
        14: ("Long", "Name-" * 500, "long@wide.example"),
        15: ("Lonk", "Name-" * 500, "lonk@wide.example"),
        **{
            user_id: ("Test", "Account", f"t{user_id}@tests.example")
            for user_id in range(100, 400)
        },
    }
    users = unrelated_users | candidate_users
    landing.add(
        user_list=[
            make_user(user_id, user_id, first_name=first, last_name=last, email=email)
            for user_id, (first, last, email) in users.items()
        ],
        user_details=[
            make_user_detail(
                user_id,
                user_id,
                [enrollment(1), enrollment(2 if user_id in (2, 3) else None)],
            )
            for user_id in users
        ],
    )
    matches_df = match_same_person(spark, landing.path)
    assert rows(matches_df.drop("confidence")) == to_multiset(
        (2, 1, 1, "same", "email_domain"),
        (3, 2, 1, "same", "course"),
        (5, 4, 4, "similar", "mailbox"),
        (13, 12, 12, "similar", "email_domain"),
        (15, 14, 14, "similar", "email_domain"),
    )


def test_unrelated_account_with_lower_id_does_not_mask_matches(spark, landing):
    rng = random.Random(9)
    first_name = "Anna Bernadette Carolina Dorothea"
    users = {
        user_id: (
            "Some",
            "".join(rng.choices("bcdfghklm", k=12)),
            f"s{user_id}@big.example",
        )
        for user_id in range(100, 2500)
    }
    users |= {
        1: (first_name, "Zimmermann Zwickenpflug", "one@tiny.example"),
        2: (first_name, "Oberholzer Rothenbuehler", "two@tiny.example"),
        3: (first_name, "Oberholzer Rothenbuehlen", "three@tiny.example"),
        # Account 13 shares its email with 11 and its login with 12, so it can only be paired with 14.
        11: ("Kim", "Dahl", "a@small.example"),
        12: ("Kim", "Dahl", "b@small.example"),
        13: ("Kim", "Dahl", "a@small.example"),
        14: ("Kim", "Dahl", "c@small.example"),
    }
    user_rows = [
        make_user(
            user_id, user_id, **dict(zip(("first_name", "last_name", "email"), user))
        )
        for user_id, user in users.items()
    ]
    user_rows[-2]["login"] = "u12"
    matches_df = match_same_person(spark, landing.add(user_list=user_rows).path)
    assert rows(
        matches_df, "lms_user_id", "same_as_user_id", "person_id"
    ) == to_multiset((3, 2, 2), (12, 11, 11), (14, 11, 11), (14, 13, 11))


def test_same_name_without_shared_attribute_forms_no_blocks(
    spark, landing, monkeypatch
):
    rng, materialized = random.Random(10), {}
    names = ["".join(rng.choices("bcdfghklm", k=12)) for _ in range(300)]
    # Each account shares its name with one account and ten courses with another. Only 0 and 300 share both a name and a course.
    courses_by_user = {
        user_id: [
            *range(user_id // 2 * 10, user_id // 2 * 10 + 10),
            *([] if user_id % 300 else [-1]),
        ]
        for user_id in range(600)
    }
    landing.add(
        user_list=[
            make_user(user_id, user_id, last_name=names[user_id % 300])
            for user_id in courses_by_user
        ],
        user_details=[
            make_user_detail(user_id, user_id, list(map(enrollment, courses)))
            for user_id, courses in courses_by_user.items()
        ],
    )

    def materialize_and_capture(df, label):
        materialized[label] = materialize(df, label)
        return materialized[label]

    monkeypatch.setattr(identities, "materialize", materialize_and_capture)
    assert rows(
        match_same_person(spark, landing.path).drop("confidence")
    ) == to_multiset((300, 0, 0, "same", "course"))
    assert rows(materialized["account-blocks"].select("account.id")) == to_multiset(
        (0,), (300,)
    )
