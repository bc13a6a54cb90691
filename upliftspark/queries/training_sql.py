"""The class balance query in DuckDB SQL, the only training query expressible in SQL."""

CLASS_BALANCE = """
    SELECT count(*) AS members, count(*) FILTER (churn = 1) AS churners,
           count(*) FILTER (churn = 0) AS non_churners, avg(churn) AS churn_rate,
           non_churners / nullif(churners, 0) AS positive_weight
    FROM churn_labels"""
