-- One row per distinct action; copies are identical rows.
SELECT DISTINCT * FROM visit_actions
