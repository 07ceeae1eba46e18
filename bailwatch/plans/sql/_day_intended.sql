days AS (SELECT {{as_of}} AS as_of),
watch_src AS (SELECT t.*, days.as_of FROM typed_i t, days WHERE days.as_of >= t.notice),
due_src AS (
    SELECT t.*, days.as_of FROM typed_i t, days
    WHERE t.end_date = days.as_of OR t.notice = days.as_of
)
