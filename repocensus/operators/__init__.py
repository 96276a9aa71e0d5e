"""DataFrame transformations for analysing listings and logs.

By convention, a ``lines`` argument holds listing lines (``source_path``, ``repo_id``, ``line`` and,
for time-based operators, ``listed_at``). A ``log_lines`` argument holds analyzer output
(``source_path``, ``project_name``, ``line_order``, ``line`` and, for time-based operators,
``logged_at``).
"""
