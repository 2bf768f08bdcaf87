SELECT date_week, CAST("ev_New" + "ev_Winback" + "ev_Reactivation" AS BIGINT) AS gains, CAST("ev_Churn" AS BIGINT) AS losses,
  CAST("ev_New" + "ev_Winback" + "ev_Reactivation" - "ev_Churn" AS BIGINT) AS net,
  CAST(sum("ev_New" + "ev_Winback" + "ev_Reactivation" - "ev_Churn") OVER (ORDER BY date_week) AS BIGINT) AS cumulative_net
FROM weekly ORDER BY date_week
