"""Reference SQL (DuckDB dialect) for checking jobs against a second engine.

The raw tables carry the default load time (2024-02-01 00:00 UTC).

Each constant computes one job's result directly from the landing tables,
registered as views under their own names (google_feed, facebook_feed,
pageview_log, lead_funnel).  The reports are written the plain way -- as
many-to-many joins -- so they check the weighted plans the jobs run.
"""

from __future__ import annotations

# Raw search-ad table: one row per non-blank feed line.
RAW_GOOGLE_ADS = r"""
WITH lines AS (
  SELECT feed_file, line_no, pulled_at,
         CASE WHEN json_valid(doc) AND json_type(doc) = 'OBJECT' THEN doc END AS j
  FROM google_feed WHERE NOT regexp_matches(doc, '^\s*$')
), fields AS (
  SELECT feed_file, line_no, pulled_at,
         json_extract_string(j, '$.ad_creative_id') AS ad_creative_id,
         json_extract_string(j, '$.ad_creative_name') AS ad_creative_name,
         json_extract_string(j, '$.clicks') AS clicks,
         json_extract_string(j, '$.cost') AS cost,
         json_extract_string(j, '$.date') AS date,
         json_extract_string(j, '$.google_campaign_id') AS google_campaign_id,
         json_extract_string(j, '$.google_campaign_name') AS google_campaign_name,
         json_extract_string(j, '$.impressions') AS impressions
  FROM lines
)
SELECT feed_file, line_no, pulled_at,
       TRY_CAST(trunc(TRY_CAST(ad_creative_id AS DECIMAL(38,10))) AS BIGINT) AS ad_creative_id,
       ad_creative_name,
       TRY_CAST(trunc(TRY_CAST(clicks AS DECIMAL(38,10))) AS INTEGER) AS clicks,
       TRY_CAST(round(TRY_CAST(cost AS DECIMAL(38,10)), 0) AS DECIMAL(10,0)) AS cost,
       CASE WHEN TRY_CAST(regexp_extract(date, '^(\d{4}-\d{2}-\d{2})([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?)?$', 1) AS DATE) IS NOT NULL
            THEN regexp_extract(date, '^(\d{4}-\d{2}-\d{2})', 1) END AS date,
       TRY_CAST(trunc(TRY_CAST(google_campaign_id AS DECIMAL(38,10))) AS BIGINT) AS google_campaign_id,
       google_campaign_name,
       TRY_CAST(trunc(TRY_CAST(impressions AS DECIMAL(38,10))) AS BIGINT) AS impressions,
       TIMESTAMPTZ '2024-02-01 00:00:00+00' AS integration_date
FROM fields
"""

# Raw social-ad table: one row per non-blank feed line.
RAW_FACEBOOK_ADS = r"""
WITH lines AS (
  SELECT feed_file, line_no, pulled_at,
         CASE WHEN json_valid(doc) AND json_type(doc) = 'OBJECT' THEN doc END AS j
  FROM facebook_feed WHERE NOT regexp_matches(doc, '^\s*$')
), fields AS (
  SELECT feed_file, line_no, pulled_at,
         json_extract_string(j, '$.clicks') AS clicks,
         json_extract_string(j, '$.cost') AS cost,
         json_extract_string(j, '$.date') AS date,
         json_extract_string(j, '$.facebook_campaign_id') AS facebook_campaign_id,
         json_extract_string(j, '$.facebook_campaign_name') AS facebook_campaign_name,
         json_extract_string(j, '$.impressions') AS impressions
  FROM lines
)
SELECT feed_file, line_no, pulled_at,
       TRY_CAST(trunc(TRY_CAST(clicks AS DECIMAL(38,10))) AS INTEGER) AS clicks,
       TRY_CAST(round(TRY_CAST(cost AS DECIMAL(38,10)), 0) AS DECIMAL(10,0)) AS cost,
       CASE WHEN TRY_CAST(regexp_extract(date, '^(\d{4}-\d{2}-\d{2})([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?)?$', 1) AS DATE) IS NOT NULL
            THEN regexp_extract(date, '^(\d{4}-\d{2}-\d{2})', 1) END AS date,
       TRY_CAST(trunc(TRY_CAST(facebook_campaign_id AS DECIMAL(38,10))) AS BIGINT) AS facebook_campaign_id,
       facebook_campaign_name,
       TRY_CAST(trunc(TRY_CAST(impressions AS DECIMAL(38,10))) AS BIGINT) AS impressions,
       TIMESTAMPTZ '2024-02-01 00:00:00+00' AS integration_date
FROM fields
"""

# Raw pageview table: ids and fields cut at fixed character positions.
RAW_PAGEVIEWS = r"""
WITH parts AS (
  SELECT log_file, line_no, received_at, logged_at,
         NULLIF(string_split(line, '|')[1], '') AS f1,
         NULLIF(string_split(line, '|')[2], '') AS f2,
         NULLIF(string_split(line, '|')[3], '') AS f3
  FROM pageview_log WHERE line <> ''
)
SELECT log_file, line_no, received_at, logged_at,
       trim(substring(f2, 12, 30)) AS device,
       trim(substring(f3, 11, 50)) AS referer,
       trim(substring(string_split(f1, 'ad_creative_id')[2], 2, 5)) AS ad_creative_id,
       trim(substring(string_split(f1, 'campaign_id')[2], 2, 6)) AS campaign_id,
       TIMESTAMPTZ '2024-02-01 00:00:00+00' AS integration_date
FROM parts
"""

# Raw lead table: typed ids, times as text without fraction, two-place revenue.
RAW_LEAD_FUNNEL = r"""
WITH parts AS (
  SELECT export_file, line_no, exported_at, string_split(line, ',') AS p
  FROM lead_funnel WHERE line <> ''
), f AS (
  SELECT export_file, line_no, exported_at,
         NULLIF(p[1], '') AS device_id, NULLIF(p[2], '') AS lead_id, NULLIF(p[3], '') AS registered_at,
         NULLIF(p[4], '') AS credit_decision, NULLIF(p[5], '') AS credit_decision_at,
         NULLIF(p[6], '') AS signed_at, NULLIF(p[7], '') AS revenue
  FROM parts
)
SELECT export_file, line_no, exported_at, device_id,
       TRY_CAST(lead_id AS BIGINT) AS lead_id,
       CASE WHEN TRY_CAST(regexp_extract(registered_at, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?$', 1) || ' ' || regexp_extract(registered_at, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?$', 2) AS TIMESTAMP) IS NOT NULL
            THEN regexp_extract(registered_at, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?$', 1) || ' ' || regexp_extract(registered_at, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?$', 2) END AS registered_at,
       credit_decision,
       CASE WHEN TRY_CAST(regexp_extract(credit_decision_at, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?$', 1) || ' ' || regexp_extract(credit_decision_at, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?$', 2) AS TIMESTAMP) IS NOT NULL
            THEN regexp_extract(credit_decision_at, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?$', 1) || ' ' || regexp_extract(credit_decision_at, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?$', 2) END AS credit_decision_at,
       CASE WHEN TRY_CAST(regexp_extract(signed_at, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?$', 1) || ' ' || regexp_extract(signed_at, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?$', 2) AS TIMESTAMP) IS NOT NULL
            THEN regexp_extract(signed_at, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?$', 1) || ' ' || regexp_extract(signed_at, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?$', 2) END AS signed_at,
       TRY_CAST(revenue AS DECIMAL(15,2)) AS revenue,
       TIMESTAMPTZ '2024-02-01 00:00:00+00' AS integration_date
FROM f
"""


def _with_raw(body: str) -> str:
    return (f"WITH google_ads AS ({RAW_GOOGLE_ADS}), facebook_ads AS ({RAW_FACEBOOK_ADS}), "
            f"pageviews AS ({RAW_PAGEVIEWS}), customer_lead_funnel AS ({RAW_LEAD_FUNNEL}) {body}")


# Spend per channel and name with every row's cost rounded first.
MOST_EXPENSIVE_CAMPAIGN = _with_raw("""
SELECT type_ads, campaigns_name, SUM(cost) AS total_cost FROM (
  SELECT 'Google' AS type_ads, ad_creative_name AS campaigns_name, cost FROM google_ads
  UNION ALL
  SELECT 'Facebook', facebook_campaign_name, cost FROM facebook_ads) s
GROUP BY 1, 2
""")

# Campaign impressions over every (approved lead, view, campaign row) triple.
MOST_PROFITABLE_CAMPAIGN = _with_raw("""
SELECT c.type_ads, c.campaigns_name, CAST(SUM(c.impressions) AS BIGINT) AS impressions
FROM customer_lead_funnel l
JOIN pageviews v ON v.device = l.device_id
JOIN (SELECT 'Google Campaigns' AS type_ads, google_campaign_id AS id, google_campaign_name AS campaigns_name, impressions FROM google_ads
      UNION ALL
      SELECT 'Facebook Campaigns', facebook_campaign_id, facebook_campaign_name, impressions FROM facebook_ads) c
  ON c.id = CASE WHEN regexp_matches(v.campaign_id, '^\\s*[+-]?[0-9]+\\s*$') THEN TRY_CAST(v.campaign_id AS BIGINT) END
WHERE l.credit_decision = 'A'
GROUP BY 1, 2
""")

# Creative clicks and cost over every (view, cost row) pair.
MOST_EFFECTIVE_CLICKS = _with_raw("""
SELECT g.ad_creative_id, g.ad_creative_name, CAST(SUM(g.clicks) AS BIGINT) AS clicks,
       CAST(SUM(g.cost) AS DECIMAL(20,0)) AS costs
FROM pageviews v
JOIN google_ads g
  ON g.ad_creative_id = CASE WHEN regexp_matches(v.ad_creative_id, '^\\s*[+-]?[0-9]+\\s*$') THEN TRY_CAST(v.ad_creative_id AS BIGINT) END
GROUP BY 1, 2
""")

# Creative impressions over every (signed lead, view, cost row) triple.
MOST_EFFECTIVE_LEADS = _with_raw("""
SELECT g.ad_creative_id, g.ad_creative_name, CAST(SUM(g.impressions) AS BIGINT) AS impressions
FROM customer_lead_funnel l
JOIN pageviews v ON v.device = l.device_id
JOIN google_ads g
  ON g.ad_creative_id = CASE WHEN regexp_matches(v.ad_creative_id, '^\\s*[+-]?[0-9]+\\s*$') THEN TRY_CAST(v.ad_creative_id AS BIGINT) END
WHERE l.signed_at IS NOT NULL
GROUP BY 1, 2
""")

# Landing files with repeated line numbers and the surplus rows they added.
DUPLICATE_DELIVERIES = """
WITH per_line AS (
  SELECT 'google_feed' AS source_table, feed_file AS file, line_no, COUNT(*) AS n FROM google_feed GROUP BY 1, 2, 3
  UNION ALL SELECT 'facebook_feed', feed_file, line_no, COUNT(*) FROM facebook_feed GROUP BY 1, 2, 3
  UNION ALL SELECT 'pageview_log', log_file, line_no, COUNT(*) FROM pageview_log GROUP BY 1, 2, 3
  UNION ALL SELECT 'lead_funnel', export_file, line_no, COUNT(*) FROM lead_funnel GROUP BY 1, 2, 3
)
SELECT source_table, file, CAST(COUNT(*) AS BIGINT) AS lines, CAST(MAX(n) AS INTEGER) AS copies,
       CAST(SUM(n) - COUNT(*) AS BIGINT) AS extra_rows
FROM per_line GROUP BY 1, 2 HAVING MAX(n) > 1
"""



# Refined pageviews: one row per (log_file, line_no), ids read to their delimiter.
CLEAN_PAGEVIEWS = r"""
WITH lines AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY log_file, line_no ORDER BY received_at) AS copy
    FROM pageview_log WHERE line <> '') d WHERE copy = 1
), parts AS (
  SELECT log_file, line_no, received_at, logged_at,
         NULLIF(string_split(line, '|')[1], '') AS f1,
         NULLIF(string_split(line, '|')[2], '') AS f2,
         NULLIF(string_split(line, '|')[3], '') AS f3
  FROM lines
), fields AS (
  SELECT log_file, line_no, received_at, logged_at, f1,
         NULLIF(trim(regexp_extract(f2, '(?s)^[^:]*:(.*)$', 1)), '') AS device,
         NULLIF(trim(regexp_extract(f3, '(?s)^[^:]*:(.*)$', 1)), '') AS referer
  FROM parts
)
SELECT log_file, line_no, received_at, logged_at, device,
       CASE WHEN referer <> '-' THEN referer END AS referer,
       TRY_CAST(NULLIF(regexp_extract(f1, 'ad_creative_id=([0-9]*)', 1), '') AS BIGINT) AS creative_id,
       TRY_CAST(NULLIF(regexp_extract(f1, 'campaign_id=([0-9]*)', 1), '') AS BIGINT) AS campaign_id,
       CASE WHEN contains(coalesce(f1, ''), 'ad_creative_id=') THEN 'search'
            WHEN contains(coalesce(f1, ''), 'campaign_id=') THEN 'social' ELSE 'other' END AS channel
FROM fields
"""

# Current search cost per (creative, day): the latest pull wins; exact 4-place cost.
UPSERT_GOOGLE_COSTS = r"""
WITH raw AS (""" + RAW_GOOGLE_ADS.replace(
    "TRY_CAST(round(TRY_CAST(cost AS DECIMAL(38,10)), 0) AS DECIMAL(10,0)) AS cost",
    "TRY_CAST(round(TRY_CAST(cost AS DECIMAL(38,10)), 4) AS DECIMAL(18,4)) AS cost") + r"""),
keyed AS (
  SELECT *, row_number() OVER (PARTITION BY ad_creative_id, date
                               ORDER BY pulled_at DESC, feed_file DESC, line_no DESC) AS rank_in_key,
         CAST(count(DISTINCT pulled_at) OVER (PARTITION BY ad_creative_id, date) AS INTEGER) AS pulls
  FROM raw WHERE ad_creative_id IS NOT NULL AND date IS NOT NULL
)
SELECT ad_creative_id, date, ad_creative_name, google_campaign_id, google_campaign_name, clicks, cost,
       impressions, pulled_at, pulls
FROM keyed WHERE rank_in_key = 1
"""

# Current social cost per (campaign, day): the latest pull wins; exact 4-place cost.
UPSERT_FACEBOOK_COSTS = r"""
WITH raw AS (""" + RAW_FACEBOOK_ADS.replace(
    "TRY_CAST(round(TRY_CAST(cost AS DECIMAL(38,10)), 0) AS DECIMAL(10,0)) AS cost",
    "TRY_CAST(round(TRY_CAST(cost AS DECIMAL(38,10)), 4) AS DECIMAL(18,4)) AS cost") + r"""),
keyed AS (
  SELECT *, row_number() OVER (PARTITION BY facebook_campaign_id, date
                               ORDER BY pulled_at DESC, feed_file DESC, line_no DESC) AS rank_in_key,
         CAST(count(DISTINCT pulled_at) OVER (PARTITION BY facebook_campaign_id, date) AS INTEGER) AS pulls
  FROM raw WHERE facebook_campaign_id IS NOT NULL AND date IS NOT NULL
)
SELECT facebook_campaign_id, date, facebook_campaign_name, clicks, cost, impressions, pulled_at, pulls
FROM keyed WHERE rank_in_key = 1
"""

_UTC_TIME = r"""CASE WHEN regexp_matches({c}, '^\d{{4}}-\d{{2}}-\d{{2}}[T ]\d{{2}}:\d{{2}}:\d{{2}}(\.\d+)?$')
            THEN TRY_CAST(replace({c}, 'T', ' ') || '+00' AS TIMESTAMPTZ) END"""

# Current state per lead: the row of its latest export, times as UTC instants.
UPSERT_LEAD_STATES = r"""
WITH parts AS (
  SELECT export_file, line_no, exported_at, string_split(line, ',') AS p
  FROM lead_funnel WHERE line <> ''
), f AS (
  SELECT export_file, line_no, exported_at,
         NULLIF(p[1], '') AS device_id, TRY_CAST(NULLIF(p[2], '') AS BIGINT) AS lead_id,
         NULLIF(p[3], '') AS registered_at, NULLIF(p[4], '') AS credit_decision,
         NULLIF(p[5], '') AS credit_decision_at, NULLIF(p[6], '') AS signed_at,
         TRY_CAST(NULLIF(p[7], '') AS DECIMAL(15,2)) AS revenue
  FROM parts
), typed AS (
  SELECT export_file, line_no, exported_at, device_id, lead_id,
         """ + _UTC_TIME.format(c="registered_at") + r""" AS registered_at,
         credit_decision,
         """ + _UTC_TIME.format(c="credit_decision_at") + r""" AS credit_decision_at,
         """ + _UTC_TIME.format(c="signed_at") + r""" AS signed_at,
         revenue
  FROM f WHERE lead_id IS NOT NULL
), keyed AS (
  SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY exported_at DESC, export_file DESC, line_no DESC) AS r,
         CAST(count(DISTINCT export_file) OVER (PARTITION BY lead_id) AS INTEGER) AS exports
  FROM typed
)
SELECT lead_id, device_id, registered_at, credit_decision, credit_decision_at, signed_at, revenue,
       exported_at, exports
FROM keyed WHERE r = 1
"""


def _with_current(body: str) -> str:
    return (f"WITH google_costs AS ({UPSERT_GOOGLE_COSTS}), facebook_costs AS ({UPSERT_FACEBOOK_COSTS}), "
            f"views AS ({CLEAN_PAGEVIEWS}), leads AS ({UPSERT_LEAD_STATES}), "
            "cost_rows AS (SELECT 'search' AS channel, google_campaign_id AS campaign_id, "
            "google_campaign_name AS campaign_name, date, clicks, cost, impressions FROM google_costs "
            "UNION ALL SELECT 'social', facebook_campaign_id, facebook_campaign_name, date, clicks, cost, "
            f"impressions FROM facebook_costs) {body}")


# Exact spend, clicks and impressions per channel, campaign id and name.
CAMPAIGN_SPEND = _with_current("""
SELECT channel, campaign_id, campaign_name, CAST(SUM(cost) AS DECIMAL(28,4)) AS spend,
       CAST(SUM(clicks) AS BIGINT) AS clicks, CAST(SUM(impressions) AS BIGINT) AS impressions
FROM cost_rows WHERE campaign_id IS NOT NULL GROUP BY 1, 2, 3
""")

# Exact spend, clicks and impressions per network and day.
DAILY_SPEND_BY_CHANNEL = _with_current("""
SELECT channel, date, CAST(SUM(cost) AS DECIMAL(28,4)) AS spend,
       CAST(SUM(clicks) AS BIGINT) AS clicks, CAST(SUM(impressions) AS BIGINT) AS impressions
FROM cost_rows GROUP BY 1, 2
""")

# Views per UTC day and channel with the paid share.
PAID_SHARE_BY_DAY = _with_current("""
SELECT strftime(timezone('UTC', logged_at), '%Y-%m-%d') AS date, CAST(COUNT(*) AS BIGINT) AS views,
       CAST(COUNT(*) FILTER (WHERE channel = 'search') AS BIGINT) AS search_views,
       CAST(COUNT(*) FILTER (WHERE channel = 'social') AS BIGINT) AS social_views,
       CAST(COUNT(*) FILTER (WHERE channel = 'other') AS BIGINT) AS other_views,
       (COUNT(*) FILTER (WHERE channel IN ('search', 'social')))::DOUBLE / COUNT(*) AS paid_share
FROM views WHERE logged_at IS NOT NULL GROUP BY 1
""")

# Views, distinct devices and paid views per referring host.
REFERER_HOST_TRAFFIC = _with_current(r"""
SELECT lower(CASE WHEN contains(referer, '://') THEN regexp_extract(referer, '(?s)://([^/?:]*)', 1)
                  ELSE referer END) AS host,
       CAST(COUNT(*) AS BIGINT) AS views, CAST(COUNT(DISTINCT device) AS BIGINT) AS devices,
       CAST(COUNT(*) FILTER (WHERE channel IN ('search', 'social')) AS BIGINT) AS paid_views
FROM views GROUP BY 1
""")

# Active, new and returning devices per UTC day.
DAILY_ACTIVE_DEVICES = _with_current("""
SELECT a.date, CAST(COUNT(*) AS BIGINT) AS active_devices,
       CAST(COUNT(*) FILTER (WHERE f.first_date = a.date) AS BIGINT) AS new_devices,
       CAST(COUNT(*) FILTER (WHERE f.first_date <> a.date) AS BIGINT) AS returning_devices
FROM (SELECT DISTINCT device, strftime(timezone('UTC', logged_at), '%Y-%m-%d') AS date
      FROM views WHERE device IS NOT NULL AND logged_at IS NOT NULL) a
JOIN (SELECT device, MIN(strftime(timezone('UTC', logged_at), '%Y-%m-%d')) AS first_date
      FROM views WHERE device IS NOT NULL AND logged_at IS NOT NULL GROUP BY 1) f USING (device)
GROUP BY 1
""")

# Leads credited to their earliest / latest paid touch in the 30 days before registering.
_TOUCH_PAIRS = """
SELECT l.lead_id, l.signed_at, l.revenue, v.channel, v.campaign_id, v.logged_at, v.log_file, v.line_no
FROM leads l JOIN views v ON v.device = l.device_id
WHERE l.registered_at IS NOT NULL AND v.channel IN ('search', 'social') AND v.campaign_id IS NOT NULL
  AND v.logged_at IS NOT NULL AND v.logged_at >= l.registered_at - INTERVAL 30 DAYS
  AND v.logged_at <= l.registered_at
"""


def _touch_credit(order: str) -> str:
    return _with_current(f"""
SELECT channel, campaign_id, CAST(COUNT(*) AS BIGINT) AS leads,
       CAST(COUNT(*) FILTER (WHERE signed_at IS NOT NULL) AS BIGINT) AS signed_leads,
       CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(25,2)) AS revenue
FROM (SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY {order}) AS r FROM ({_TOUCH_PAIRS}) p) t
WHERE r = 1 GROUP BY 1, 2
""")


FIRST_TOUCH_ATTRIBUTION = _touch_credit("logged_at, log_file, line_no")
LAST_TOUCH_ATTRIBUTION = _touch_credit("logged_at DESC, log_file DESC, line_no DESC")

# Distinct leads, approvals and signings among devices that saw each creative.
CREATIVE_LEADS = _with_current("""
SELECT v.creative_id, CAST(COUNT(DISTINCT l.lead_id) AS BIGINT) AS leads,
       CAST(COUNT(DISTINCT l.lead_id) FILTER (WHERE l.credit_decision = 'A') AS BIGINT) AS approved_leads,
       CAST(COUNT(DISTINCT l.lead_id) FILTER (WHERE l.signed_at IS NOT NULL) AS BIGINT) AS signed_leads
FROM views v JOIN leads l ON l.device_id = v.device
WHERE v.creative_id IS NOT NULL GROUP BY 1
""")

# Median and p90 hours from registration to decision per month and decision code.
DECISION_LATENCY_BY_MONTH = _with_current("""
SELECT month, credit_decision, CAST(COUNT(*) AS BIGINT) AS leads,
       (MAX(hours) FILTER (WHERE r = (n + 1) // 2) + MAX(hours) FILTER (WHERE r = (n + 2) // 2)) / 2 AS median_hours,
       MAX(hours) FILTER (WHERE r = (9 * n + 9) // 10) AS p90_hours
FROM (SELECT *, row_number() OVER (PARTITION BY month, credit_decision ORDER BY hours) AS r,
             COUNT(*) OVER (PARTITION BY month, credit_decision) AS n
      FROM (SELECT strftime(timezone('UTC', registered_at), '%Y-%m') AS month, credit_decision,
                   (epoch_us(credit_decision_at) - epoch_us(registered_at)) / 3600000000.0 AS hours
            FROM leads WHERE registered_at IS NOT NULL AND credit_decision IS NOT NULL
              AND credit_decision_at IS NOT NULL) h) ranked
GROUP BY 1, 2
""")

# Clicks, impressions, exact cost, CTR and CPC per creative; name from its latest day.
CREATIVE_CLICKS = _with_current("""
SELECT ad_creative_id,
       arg_min(ad_creative_name, (-epoch(CAST(date AS DATE)), ad_creative_name)) FILTER (WHERE ad_creative_name IS NOT NULL) AS ad_creative_name,
       CAST(SUM(clicks) AS BIGINT) AS clicks, CAST(SUM(impressions) AS BIGINT) AS impressions,
       CAST(SUM(cost) AS DECIMAL(28,4)) AS cost,
       CASE WHEN SUM(impressions) <> 0 THEN SUM(clicks)::DOUBLE / SUM(impressions) END AS ctr,
       CASE WHEN SUM(clicks) <> 0 THEN SUM(cost)::DOUBLE / SUM(clicks) END AS cpc
FROM google_costs GROUP BY 1
""")

# Names carried by renamed campaigns, with first and last day and day count.
CAMPAIGN_NAME_HISTORY = _with_current("""
SELECT channel, campaign_id, campaign_name, MIN(date) AS first_date, MAX(date) AS last_date,
       CAST(COUNT(DISTINCT date) AS BIGINT) AS days
FROM cost_rows
WHERE campaign_id IS NOT NULL AND (channel, campaign_id) IN (
  SELECT channel, campaign_id FROM (SELECT DISTINCT channel, campaign_id, campaign_name FROM cost_rows
                                    WHERE campaign_id IS NOT NULL) n
  GROUP BY 1, 2 HAVING COUNT(*) >= 2)
GROUP BY 1, 2, 3
""")

# Weekly spend per campaign (Monday weeks) and change from the previous week.
WEEK_OVER_WEEK_SPEND = _with_current("""
SELECT w.channel, w.campaign_id, w.week_start, w.spend, COALESCE(p.spend, 0)::DECIMAL(28,4) AS prev_spend,
       CAST(w.spend - COALESCE(p.spend, 0) AS DECIMAL(29,4)) AS change,
       CASE WHEN COALESCE(p.spend, 0) <> 0 THEN (w.spend - p.spend)::DOUBLE / p.spend::DOUBLE END AS change_pct
FROM (SELECT channel, campaign_id, strftime(date_trunc('week', CAST(date AS DATE)), '%Y-%m-%d') AS week_start,
             CAST(COALESCE(SUM(cost), 0) AS DECIMAL(28,4)) AS spend
      FROM cost_rows WHERE campaign_id IS NOT NULL GROUP BY 1, 2, 3) w
LEFT JOIN (SELECT channel, campaign_id, strftime(date_trunc('week', CAST(date AS DATE)) + INTERVAL 7 DAYS, '%Y-%m-%d') AS week_start,
                  CAST(COALESCE(SUM(cost), 0) AS DECIMAL(28,4)) AS spend
           FROM cost_rows WHERE campaign_id IS NOT NULL GROUP BY 1, 2, 3) p
  USING (channel, campaign_id, week_start)
""")

# Distinct leads, decisions, approvals, signings and revenue per traffic channel of the device.
FUNNEL_CONVERSION_BY_CHANNEL = _with_current("""
SELECT channel, CAST(COUNT(*) AS BIGINT) AS leads,
       CAST(COUNT(*) FILTER (WHERE credit_decision IN ('A', 'D')) AS BIGINT) AS decided,
       CAST(COUNT(*) FILTER (WHERE credit_decision = 'A') AS BIGINT) AS approved,
       CAST(COUNT(*) FILTER (WHERE signed_at IS NOT NULL) AS BIGINT) AS signed,
       CAST(SUM(revenue) FILTER (WHERE signed_at IS NOT NULL) AS DECIMAL(25,2)) AS revenue,
       CASE WHEN COUNT(*) FILTER (WHERE credit_decision IN ('A', 'D')) <> 0
            THEN (COUNT(*) FILTER (WHERE credit_decision = 'A'))::DOUBLE / COUNT(*) FILTER (WHERE credit_decision IN ('A', 'D')) END AS approval_rate,
       CASE WHEN COUNT(*) FILTER (WHERE credit_decision = 'A') <> 0
            THEN (COUNT(*) FILTER (WHERE signed_at IS NOT NULL))::DOUBLE / COUNT(*) FILTER (WHERE credit_decision = 'A') END AS sign_rate
FROM (SELECT l.*, COALESCE(c.channel, 'none') AS channel
      FROM leads l LEFT JOIN (SELECT DISTINCT device, channel FROM views WHERE device IS NOT NULL) c
        ON c.device = l.device_id) x
GROUP BY 1
""")

# Revenue of signed leads shared over the campaigns their device saw, minus spend.
CAMPAIGN_PROFIT = _with_current("""
SELECT channel, campaign_id, COALESCE(a.attributed_revenue, 0) AS attributed_revenue,
       COALESCE(s.spend, 0) AS spend, COALESCE(a.attributed_revenue, 0) - COALESCE(s.spend, 0) AS profit
FROM (SELECT e.channel, e.campaign_id, SUM(l.revenue::DOUBLE / k.n) AS attributed_revenue
      FROM (SELECT DISTINCT device, channel, campaign_id FROM views
            WHERE device IS NOT NULL AND channel IN ('search', 'social') AND campaign_id IS NOT NULL) e
      JOIN (SELECT device, COUNT(*) AS n FROM (SELECT DISTINCT device, channel, campaign_id FROM views
            WHERE device IS NOT NULL AND channel IN ('search', 'social') AND campaign_id IS NOT NULL) d GROUP BY 1) k
        USING (device)
      JOIN leads l ON l.device_id = e.device
      WHERE l.signed_at IS NOT NULL AND l.revenue IS NOT NULL GROUP BY 1, 2) a
FULL OUTER JOIN (SELECT channel, campaign_id, COALESCE(SUM(cost), 0)::DOUBLE AS spend FROM cost_rows
                 WHERE campaign_id IS NOT NULL GROUP BY 1, 2) s USING (channel, campaign_id)
""")

# Spend per exposed lead and per exposed signed lead.
COST_PER_LEAD_BY_CAMPAIGN = _with_current("""
SELECT channel, campaign_id, COALESCE(s.spend, 0) AS spend, COALESCE(x.leads, 0) AS leads,
       COALESCE(x.signed_leads, 0) AS signed_leads,
       CASE WHEN COALESCE(x.leads, 0) <> 0 THEN COALESCE(s.spend, 0) / x.leads END AS cost_per_lead,
       CASE WHEN COALESCE(x.signed_leads, 0) <> 0 THEN COALESCE(s.spend, 0) / x.signed_leads END AS cost_per_signed
FROM (SELECT e.channel, e.campaign_id, CAST(COUNT(DISTINCT l.lead_id) AS BIGINT) AS leads,
             CAST(COUNT(DISTINCT l.lead_id) FILTER (WHERE l.signed_at IS NOT NULL) AS BIGINT) AS signed_leads
      FROM (SELECT DISTINCT device, channel, campaign_id FROM views
            WHERE device IS NOT NULL AND channel IN ('search', 'social') AND campaign_id IS NOT NULL) e
      JOIN leads l ON l.device_id = e.device GROUP BY 1, 2) x
FULL OUTER JOIN (SELECT channel, campaign_id, COALESCE(SUM(cost), 0)::DOUBLE AS spend FROM cost_rows
                 WHERE campaign_id IS NOT NULL GROUP BY 1, 2) s USING (channel, campaign_id)
""")

# Sessions per device: a gap of more than 30 minutes starts a new one.
SESSIONIZE_PAGEVIEWS = _with_current("""
SELECT device, CAST(session_no AS INTEGER) AS session_no, MIN(logged_at) AS session_start,
       MAX(logged_at) AS session_end, CAST(COUNT(*) AS BIGINT) AS views,
       first(channel ORDER BY logged_at, log_file, line_no) AS entry_channel,
       first(campaign_id ORDER BY logged_at, log_file, line_no) AS entry_campaign_id
FROM (SELECT *, SUM(starts) OVER (PARTITION BY device ORDER BY logged_at, log_file, line_no
                                  ROWS UNBOUNDED PRECEDING) AS session_no
      FROM (SELECT *, CASE WHEN lag(logged_at) OVER w IS NULL
                            OR logged_at - lag(logged_at) OVER w > INTERVAL 30 MINUTES THEN 1 ELSE 0 END AS starts
            FROM views WHERE device IS NOT NULL AND logged_at IS NOT NULL
            WINDOW w AS (PARTITION BY device ORDER BY logged_at, log_file, line_no)) a) b
GROUP BY device, session_no
""")

# Ad ids in pageview URLs that no cost feed knows.
ORPHAN_VIEW_IDS = _with_current("""
SELECT id_kind, id, CAST(COUNT(*) AS BIGINT) AS views, CAST(COUNT(DISTINCT device) AS BIGINT) AS devices FROM (
  SELECT 'creative' AS id_kind, creative_id AS id, device FROM views
  WHERE channel = 'search' AND creative_id IS NOT NULL AND creative_id NOT IN (SELECT ad_creative_id FROM google_costs)
  UNION ALL
  SELECT 'search_campaign', campaign_id, device FROM views
  WHERE channel = 'search' AND campaign_id IS NOT NULL
    AND campaign_id NOT IN (SELECT google_campaign_id FROM google_costs WHERE google_campaign_id IS NOT NULL)
  UNION ALL
  SELECT 'social_campaign', campaign_id, device FROM views
  WHERE channel = 'social' AND campaign_id IS NOT NULL
    AND campaign_id NOT IN (SELECT facebook_campaign_id FROM facebook_costs)) o
GROUP BY 1, 2
""")

# Linear credit: each lead split equally over its paid touches in the 30-day lookback.
LINEAR_ATTRIBUTION = _with_current("""
SELECT channel, campaign_id, SUM(1.0 / n) AS credited_leads,
       SUM(CASE WHEN signed_at IS NOT NULL THEN 1.0 / n ELSE 0 END) AS credited_signed,
       SUM(COALESCE(revenue, 0)::DOUBLE / n) AS credited_revenue
FROM (SELECT *, COUNT(*) OVER (PARTITION BY lead_id) AS n FROM (""" + _TOUCH_PAIRS + """) p) t
GROUP BY 1, 2
""")

# Leads by the order in which their device first reached the site through each channel.
CHANNEL_PATH_COUNTS = _with_current("""
SELECT COALESCE(p.path, 'none') AS path, CAST(COUNT(*) AS BIGINT) AS leads,
       CAST(COUNT(*) FILTER (WHERE l.signed_at IS NOT NULL) AS BIGINT) AS signed_leads,
       CAST(COALESCE(SUM(l.revenue), 0) AS DECIMAL(25,2)) AS revenue
FROM leads l LEFT JOIN (
  SELECT lead_id, string_agg(channel, '>' ORDER BY first_t, first_file, first_line) AS path
  FROM (SELECT l.lead_id, v.channel, MIN(v.logged_at) AS first_t,
               arg_min(v.log_file, (v.logged_at, v.log_file, v.line_no)) AS first_file,
               arg_min(v.line_no, (v.logged_at, v.log_file, v.line_no)) AS first_line
        FROM leads l JOIN views v ON v.device = l.device_id
        WHERE l.registered_at IS NOT NULL AND v.logged_at IS NOT NULL
          AND v.logged_at >= l.registered_at - INTERVAL 30 DAYS AND v.logged_at <= l.registered_at
        GROUP BY 1, 2) c
  GROUP BY 1) p ON p.lead_id = l.lead_id
WHERE l.registered_at IS NOT NULL
GROUP BY 1
""")

# Trailing seven-day spend per network for every calendar day.
ROLLING_7DAY_SPEND = _with_current("""
SELECT channel, strftime(day, '%Y-%m-%d') AS date, spend,
       CAST(SUM(spend) OVER (PARTITION BY channel ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
            AS DECIMAL(28,4)) AS spend_7d
FROM (SELECT c.channel, c.day, CAST(COALESCE(d.spend, 0) AS DECIMAL(28,4)) AS spend
      FROM (SELECT channel, CAST(unnest(generate_series(MIN(CAST(date AS DATE)), MAX(CAST(date AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day
            FROM cost_rows GROUP BY 1) c
      LEFT JOIN (SELECT channel, CAST(date AS DATE) AS day, COALESCE(SUM(cost), 0) AS spend FROM cost_rows GROUP BY 1, 2) d
        USING (channel, day)) f
""")

# Days whose network spend departs from the previous 28 days by more than 3 standard deviations.
DAILY_SPEND_ANOMALIES = _with_current("""
, daily AS (SELECT channel, date, CAST(date AS DATE) AS day, COALESCE(SUM(cost), 0)::DOUBLE AS spend
            FROM cost_rows GROUP BY 1, 2)
SELECT channel, date, spend, mean_28, std_28, z, COALESCE(abs(z) > 3, false) AS is_anomaly
FROM (SELECT *, CASE WHEN std_28 <> 0 THEN (spend - mean_28) / std_28 END AS z
      FROM (SELECT d.channel, d.date, d.spend, COUNT(w.spend) AS n, AVG(w.spend) AS mean_28,
                   STDDEV_SAMP(w.spend) AS std_28
            FROM daily d LEFT JOIN daily w
              ON w.channel = d.channel AND w.day BETWEEN d.day - 28 AND d.day - 1
            GROUP BY 1, 2, 3) s
      WHERE n >= 7) t
""")

# Campaigns ranked by spend inside each network, with share and cumulative share.
SPEND_RANK_WITHIN_CHANNEL = _with_current("""
SELECT channel, campaign_id, spend, CAST(rank() OVER (PARTITION BY channel ORDER BY spend DESC) AS INTEGER) AS rank,
       CASE WHEN total <> 0 THEN spend / total END AS share,
       SUM(CASE WHEN total <> 0 THEN spend / total END) OVER (PARTITION BY channel ORDER BY spend DESC, campaign_id
                                                              ROWS UNBOUNDED PRECEDING) AS cumulative_share
FROM (SELECT channel, campaign_id, spend, SUM(spend) OVER (PARTITION BY channel) AS total
      FROM (SELECT channel, campaign_id, COALESCE(SUM(cost), 0)::DOUBLE AS spend FROM cost_rows
            WHERE campaign_id IS NOT NULL GROUP BY 1, 2) a) b
""")

# Every pull of both feeds with exact cost.
RESTATEMENT_PULLS = r"""
WITH g AS (""" + RAW_GOOGLE_ADS.replace(
    "TRY_CAST(round(TRY_CAST(cost AS DECIMAL(38,10)), 0) AS DECIMAL(10,0)) AS cost",
    "TRY_CAST(round(TRY_CAST(cost AS DECIMAL(38,10)), 4) AS DECIMAL(18,4)) AS cost") + r"""),
f AS (""" + RAW_FACEBOOK_ADS.replace(
    "TRY_CAST(round(TRY_CAST(cost AS DECIMAL(38,10)), 0) AS DECIMAL(10,0)) AS cost",
    "TRY_CAST(round(TRY_CAST(cost AS DECIMAL(38,10)), 4) AS DECIMAL(18,4)) AS cost") + r"""),
pulls AS (
  SELECT 'search' AS channel, ad_creative_id AS ad_id, google_campaign_id AS campaign_id, date, pulled_at, feed_file, line_no, clicks, cost, impressions
  FROM g WHERE ad_creative_id IS NOT NULL AND date IS NOT NULL
  UNION ALL
  SELECT 'social', facebook_campaign_id, facebook_campaign_id, date, pulled_at, feed_file, line_no, clicks, cost, impressions
  FROM f WHERE facebook_campaign_id IS NOT NULL AND date IS NOT NULL
)"""

# How the latest pull of each restated (ad, day) changed its first pull.
RESTATEMENT_CHANGES = RESTATEMENT_PULLS + """, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY channel, ad_id, date ORDER BY pulled_at, feed_file, line_no) AS first_rank,
         row_number() OVER (PARTITION BY channel, ad_id, date ORDER BY pulled_at DESC, feed_file DESC, line_no DESC) AS last_rank,
         COUNT(DISTINCT pulled_at) OVER (PARTITION BY channel, ad_id, date) AS pulls
  FROM pulls
)
SELECT a.channel, a.ad_id, a.date, a.pulled_at AS first_pulled_at, b.pulled_at AS last_pulled_at,
       CAST(b.clicks AS BIGINT) - a.clicks AS clicks_change,
       CAST(b.cost - a.cost AS DECIMAL(19,4)) AS cost_change,
       b.impressions - a.impressions AS impressions_change
FROM ranked a JOIN ranked b USING (channel, ad_id, date)
WHERE a.first_rank = 1 AND b.last_rank = 1 AND a.pulls >= 2
"""

# Creatives and social campaigns paid for but never seen in the log.
UNVIEWED_SPEND = _with_current("""
SELECT 'search' AS channel, ad_creative_id AS ad_id, CAST(SUM(cost) AS DECIMAL(28,4)) AS spend,
       CAST(COUNT(DISTINCT date) AS BIGINT) AS days
FROM google_costs WHERE ad_creative_id NOT IN (SELECT creative_id FROM views WHERE creative_id IS NOT NULL)
GROUP BY 1, 2
UNION ALL
SELECT 'social', facebook_campaign_id, CAST(SUM(cost) AS DECIMAL(28,4)), CAST(COUNT(DISTINCT date) AS BIGINT)
FROM facebook_costs
WHERE facebook_campaign_id NOT IN (SELECT campaign_id FROM views WHERE channel = 'social' AND campaign_id IS NOT NULL)
GROUP BY 1, 2
""")

# Campaign ids used by both networks with each side's latest name, spend and views.
CROSS_CHANNEL_CAMPAIGN_IDS = _with_current("""
SELECT s.campaign_id, s.search_name, f.social_name, s.search_spend, f.social_spend,
       CAST((SELECT COUNT(*) FROM views v WHERE v.campaign_id = s.campaign_id AND v.channel = 'search') AS BIGINT) AS search_views,
       CAST((SELECT COUNT(*) FROM views v WHERE v.campaign_id = s.campaign_id AND v.channel = 'social') AS BIGINT) AS social_views
FROM (SELECT google_campaign_id AS campaign_id,
             arg_min(google_campaign_name, (-epoch(CAST(date AS DATE)), google_campaign_name)) FILTER (WHERE google_campaign_name IS NOT NULL) AS search_name,
             CAST(SUM(cost) AS DECIMAL(28,4)) AS search_spend
      FROM google_costs WHERE google_campaign_id IS NOT NULL GROUP BY 1) s
JOIN (SELECT facebook_campaign_id AS campaign_id,
             arg_min(facebook_campaign_name, (-epoch(CAST(date AS DATE)), facebook_campaign_name)) FILTER (WHERE facebook_campaign_name IS NOT NULL) AS social_name,
             CAST(SUM(cost) AS DECIMAL(28,4)) AS social_spend
      FROM facebook_costs GROUP BY 1) f USING (campaign_id)
""")

# Median and p90 hours from a lead's first visit to registration, by that visit's channel.
VIEW_TO_REGISTRATION_LATENCY = _with_current("""
SELECT channel, CAST(COUNT(*) AS BIGINT) AS leads,
       (MAX(hours) FILTER (WHERE r = (n + 1) // 2) + MAX(hours) FILTER (WHERE r = (n + 2) // 2)) / 2 AS median_hours,
       MAX(hours) FILTER (WHERE r = (9 * n + 9) // 10) AS p90_hours
FROM (SELECT *, row_number() OVER (PARTITION BY channel ORDER BY hours) AS r, COUNT(*) OVER (PARTITION BY channel) AS n
      FROM (SELECT f.channel, (epoch_us(l.registered_at) - epoch_us(f.logged_at)) / 3600000000.0 AS hours
            FROM leads l
            JOIN (SELECT device, arg_min(channel, (logged_at, log_file, line_no)) AS channel, MIN(logged_at) AS logged_at
                  FROM views WHERE device IS NOT NULL AND logged_at IS NOT NULL GROUP BY 1) f
              ON f.device = l.device_id
            WHERE l.registered_at IS NOT NULL AND f.logged_at <= l.registered_at) h) ranked
GROUP BY 1
""")

# Session count, depth, bounce rate and duration per entry channel.
SESSION_SUMMARY_BY_CHANNEL = "SELECT entry_channel, CAST(COUNT(*) AS BIGINT) AS sessions, AVG(views) AS avg_views, " \
    "AVG(CASE WHEN views = 1 THEN 1.0 ELSE 0.0 END) AS bounce_rate, " \
    "AVG((epoch_us(session_end) - epoch_us(session_start)) / 1000000.0) AS avg_duration_seconds " \
    "FROM (" + SESSIONIZE_PAGEVIEWS + ") s GROUP BY 1"

# Time-decay credit: weights halve every seven days before registration.
TIME_DECAY_ATTRIBUTION = _with_current("""
SELECT channel, campaign_id, SUM(w / z) AS credited_leads,
       SUM(CASE WHEN signed_at IS NOT NULL THEN w / z ELSE 0 END) AS credited_signed,
       SUM(COALESCE(revenue, 0)::DOUBLE * w / z) AS credited_revenue
FROM (SELECT *, SUM(w) OVER (PARTITION BY lead_id) AS z
      FROM (SELECT p.*, pow(2.0, -((epoch_us(reg) - epoch_us(logged_at)) / 86400000000.0) / 7.0) AS w
            FROM (""" + _TOUCH_PAIRS.replace("SELECT l.lead_id,", "SELECT l.registered_at AS reg, l.lead_id,") + """) p) a) b
GROUP BY 1, 2
""")

# The 100 busiest devices with first and last hit, campaigns and leads.
TOP_DEVICES_BY_VIEWS = _with_current("""
SELECT CAST(row_number() OVER (ORDER BY views DESC, device) AS INTEGER) AS rank, device, views, first_seen, last_seen,
       campaigns, leads
FROM (SELECT v.device, CAST(COUNT(*) AS BIGINT) AS views, MIN(logged_at) AS first_seen, MAX(logged_at) AS last_seen,
             CAST(COUNT(DISTINCT campaign_id) AS BIGINT) AS campaigns,
             CAST((SELECT COUNT(DISTINCT lead_id) FROM leads l WHERE l.device_id = v.device) AS BIGINT) AS leads
      FROM views v WHERE device IS NOT NULL GROUP BY v.device
      ORDER BY views DESC, device LIMIT 100) t
""")

# Ledger of an incremental load of every landing file: distinct line numbers per file.
INGEST_NEW_LANDING_FILES = """
SELECT 'google_feed' AS source_table, feed_file AS file, CAST(COUNT(DISTINCT line_no) AS BIGINT) AS lines FROM google_feed GROUP BY 2
UNION ALL SELECT 'facebook_feed', feed_file, CAST(COUNT(DISTINCT line_no) AS BIGINT) FROM facebook_feed GROUP BY 2
UNION ALL SELECT 'pageview_log', log_file, CAST(COUNT(DISTINCT line_no) AS BIGINT) FROM pageview_log GROUP BY 2
UNION ALL SELECT 'lead_funnel', export_file, CAST(COUNT(DISTINCT line_no) AS BIGINT) FROM lead_funnel GROUP BY 2
"""

# The raw search-ad table cast to its serving declaration.
CONFORM_TO_SERVING_SCHEMA = "SELECT TRY_CAST(ad_creative_id AS INTEGER) AS ad_creative_id, " \
    "substring(ad_creative_name, 1, 255) AS ad_creative_name, TRY_CAST(clicks AS INTEGER) AS clicks, " \
    "CAST(cost AS DECIMAL(15,5)) AS cost, CAST(date || ' 00:00:00+00' AS TIMESTAMPTZ) AS date, " \
    "TRY_CAST(google_campaign_id AS INTEGER) AS google_campaign_id, " \
    "substring(google_campaign_name, 1, 255) AS google_campaign_name, " \
    "TRY_CAST(impressions AS INTEGER) AS impressions, integration_date FROM (" + RAW_GOOGLE_ADS + ") r"

# Lines whose fixed-width ids differ from the ids read to their delimiter.
URL_ID_ANOMALIES = r"""
WITH lines AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY log_file, line_no ORDER BY received_at) AS copy
                 FROM pageview_log WHERE line <> '') d WHERE copy = 1
), f AS (
  SELECT log_file, line_no, NULLIF(string_split(line, '|')[1], '') AS f1 FROM lines
), ids AS (
  SELECT log_file, line_no, 'creative' AS id_kind,
         trim(substring(string_split(f1, 'ad_creative_id')[2], 2, 5)) AS fixed_text,
         TRY_CAST(NULLIF(regexp_extract(f1, 'ad_creative_id=([0-9]*)', 1), '') AS BIGINT) AS delimited_id FROM f
  UNION ALL
  SELECT log_file, line_no, 'campaign', trim(substring(string_split(f1, 'campaign_id')[2], 2, 6)),
         TRY_CAST(NULLIF(regexp_extract(f1, 'campaign_id=([0-9]*)', 1), '') AS BIGINT) FROM f
)
SELECT log_file, line_no, id_kind, fixed_text, fixed_id, delimited_id FROM (
  SELECT *, CASE WHEN regexp_matches(fixed_text, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(fixed_text AS BIGINT) END AS fixed_id
  FROM ids) x
WHERE fixed_id IS DISTINCT FROM delimited_id
"""

# Per campaign and day: feed spend, clicks, impressions and the views the campaign brought.
CAMPAIGN_DAILY_PERFORMANCE = _with_current("""
SELECT channel, campaign_id, date, c.spend, c.clicks, c.impressions, COALESCE(v.views, 0) AS views
FROM (SELECT channel, campaign_id, date, CAST(SUM(cost) AS DECIMAL(28,4)) AS spend,
             CAST(SUM(clicks) AS BIGINT) AS clicks, CAST(SUM(impressions) AS BIGINT) AS impressions
      FROM cost_rows WHERE campaign_id IS NOT NULL GROUP BY 1, 2, 3) c
FULL OUTER JOIN (SELECT channel, campaign_id, strftime(timezone('UTC', logged_at), '%Y-%m-%d') AS date,
                        CAST(COUNT(*) AS BIGINT) AS views
                 FROM views WHERE channel IN ('search', 'social') AND campaign_id IS NOT NULL
                   AND logged_at IS NOT NULL GROUP BY 1, 2, 3) v USING (channel, campaign_id, date)
""")

# Every failing landing line with the first rule it breaks.
QUARANTINE_BAD_LINES = r"""
SELECT DISTINCT source_table, file, line_no, reason, raw FROM (
  SELECT 'google_feed' AS source_table, g.feed_file AS file, g.line_no, g.doc AS raw,
         CASE WHEN regexp_matches(g.doc, '^\s*$') THEN 'empty'
              WHEN NOT (json_valid(g.doc) AND json_type(g.doc) = 'OBJECT') THEN 'not_json'
              WHEN r.ad_creative_id IS NULL OR r.date IS NULL THEN 'no_key'
              WHEN r.clicks IS NULL OR r.cost IS NULL OR r.impressions IS NULL
                   OR r.clicks < 0 OR r.cost < 0 OR r.impressions < 0 THEN 'bad_measure' END AS reason
  FROM google_feed g LEFT JOIN (""" + RAW_GOOGLE_ADS + r""") r ON r.feed_file = g.feed_file AND r.line_no = g.line_no
  UNION ALL
  SELECT 'facebook_feed', f.feed_file, f.line_no, f.doc,
         CASE WHEN regexp_matches(f.doc, '^\s*$') THEN 'empty'
              WHEN NOT (json_valid(f.doc) AND json_type(f.doc) = 'OBJECT') THEN 'not_json'
              WHEN r.facebook_campaign_id IS NULL OR r.date IS NULL THEN 'no_key'
              WHEN r.clicks IS NULL OR r.cost IS NULL OR r.impressions IS NULL
                   OR r.clicks < 0 OR r.cost < 0 OR r.impressions < 0 THEN 'bad_measure' END
  FROM facebook_feed f LEFT JOIN (""" + RAW_FACEBOOK_ADS + r""") r ON r.feed_file = f.feed_file AND r.line_no = f.line_no
  UNION ALL
  SELECT 'pageview_log', log_file, line_no, line,
         CASE WHEN line = '' THEN 'empty'
              WHEN len(string_split(line, '|')) < 3 THEN 'short'
              WHEN NULLIF(trim(substring(NULLIF(string_split(line, '|')[2], ''), 12, 30)), '') IS NULL THEN 'no_device' END
  FROM pageview_log
  UNION ALL
  SELECT 'lead_funnel', export_file, line_no, line,
         CASE WHEN line = '' THEN 'empty'
              WHEN string_split(line, ',')[1] = 'device_id' THEN 'header'
              WHEN len(string_split(line, ',')) < 7 THEN 'short'
              WHEN TRY_CAST(NULLIF(string_split(line, ',')[2], '') AS BIGINT) IS NULL THEN 'bad_lead'
              WHEN list_bool_or([NULLIF(t, '') IS NOT NULL AND NOT coalesce(
                     regexp_matches(t, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?$')
                     AND TRY_CAST(regexp_extract(t, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' ||
                                  regexp_extract(t, '[T ](\d{2}:\d{2}:\d{2})', 1) AS TIMESTAMP) IS NOT NULL, false)
                   FOR t IN string_split(line, ',')[3:3] || string_split(line, ',')[5:6]]) THEN 'bad_time' END
  FROM lead_funnel) q
WHERE reason IS NOT NULL
"""

# Reference SQL by job name.
# Click-through rate of each creative against its age, with the weighted regression written out.
CREATIVE_FATIGUE = _with_current("""
, shown AS (
  SELECT ad_creative_id, CAST(date AS DATE) AS day, clicks, impressions AS n,
         date_diff('day', MIN(CAST(date AS DATE)) OVER (PARTITION BY ad_creative_id), CAST(date AS DATE)) AS t
  FROM google_costs WHERE impressions > 0
), mean AS (
  SELECT ad_creative_id, SUM(n * t) / SUM(n)::DOUBLE AS m, SUM(clicks) / SUM(n)::DOUBLE AS p
  FROM shown WHERE clicks IS NOT NULL GROUP BY 1
), fit AS (
  SELECT ad_creative_id, strftime(MIN(day - CAST(t AS INTEGER)), '%Y-%m-%d') AS first_date, COUNT(*) AS days, ANY_VALUE(p) AS ctr,
         SUM(clicks) FILTER (WHERE t <= 6) / (SUM(n) FILTER (WHERE t <= 6))::DOUBLE AS first_week_ctr,
         CASE WHEN MIN(t) < MAX(t) THEN SUM((clicks - p * n) * (t - m)) / SUM(n * (t - m) * (t - m)) END AS slope,
         SUM(n * (t - m) * (t - m)) AS v
  FROM shown JOIN mean USING (ad_creative_id) WHERE clicks IS NOT NULL GROUP BY 1
), scored AS (
  SELECT *, CASE WHEN ctr > 0 AND ctr < 1 THEN slope * sqrt(v / (ctr * (1 - ctr))) END AS z FROM fit
)
SELECT ad_creative_id, first_date, days, ctr, first_week_ctr, slope AS ctr_change_per_day, z, COALESCE(z < -2, false) AS is_fatigued
FROM scored
""")

# What each close knew, computed anew for every month, minus what the month before knew.
MONTHLY_SPEND_CLOSE = RESTATEMENT_PULLS + """
, months AS (SELECT DISTINCT strftime(timezone('UTC', pulled_at) - INTERVAL 2 DAYS, '%Y-%m') AS b FROM pulls
), latest AS (
  SELECT b, channel, ad_id, date, campaign_id, cost,
         row_number() OVER (PARTITION BY b, channel, ad_id, date ORDER BY pulled_at DESC, feed_file DESC, line_no DESC) AS r
  FROM months JOIN pulls ON strftime(timezone('UTC', pulled_at) - INTERVAL 2 DAYS, '%Y-%m') <= b
), known AS (
  SELECT channel, campaign_id, date[1:7] AS spend_month, b, SUM(COALESCE(cost, 0)) AS amount
  FROM latest WHERE r = 1 AND campaign_id IS NOT NULL GROUP BY 1, 2, 3, 4
), every AS (
  SELECT k.channel, k.campaign_id, k.spend_month, m.b, COALESCE(n.amount, 0) AS amount
  FROM (SELECT DISTINCT channel, campaign_id, spend_month FROM known) k CROSS JOIN months m
  LEFT JOIN known n ON n.channel = k.channel AND n.campaign_id = k.campaign_id AND n.spend_month = k.spend_month AND n.b = m.b
), booked AS (
  SELECT channel, campaign_id, spend_month, b AS booked_month,
         CAST(amount - COALESCE(lag(amount) OVER (PARTITION BY channel, campaign_id, spend_month ORDER BY b), 0) AS DECIMAL(28,4)) AS amount
  FROM every
)
SELECT *, booked_month > spend_month AS is_adjustment FROM booked WHERE amount <> 0
"""

# Last-touch revenue against the spend of the touch's week.
CAMPAIGN_RETURN_ON_SPEND = _with_current(f"""
, spend AS (
  SELECT channel, campaign_id, strftime(date_trunc('week', CAST(date AS DATE)), '%Y-%m-%d') AS week_start, COALESCE(SUM(cost), 0) AS spend
  FROM cost_rows WHERE campaign_id IS NOT NULL GROUP BY 1, 2, 3
), credit AS (
  SELECT channel, campaign_id, strftime(date_trunc('week', timezone('UTC', logged_at)), '%Y-%m-%d') AS week_start,
         COUNT(*) AS leads, COALESCE(SUM(revenue), 0) AS revenue
  FROM (SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY logged_at DESC, log_file DESC, line_no DESC) AS r FROM ({_TOUCH_PAIRS}) p) t
  WHERE r = 1 GROUP BY 1, 2, 3
), weeks AS (
  SELECT channel, campaign_id, week_start, COALESCE(spend, 0) AS spend, COALESCE(leads, 0) AS leads, COALESCE(revenue, 0) AS revenue,
         CASE WHEN spend > 0 THEN COALESCE(revenue, 0)::DOUBLE / spend::DOUBLE END AS return_on_spend
  FROM spend FULL JOIN credit USING (channel, campaign_id, week_start)
)
SELECT *, CASE WHEN return_on_spend IS NOT NULL
               THEN rank() OVER (PARTITION BY week_start ORDER BY return_on_spend DESC NULLS LAST) END AS week_rank
FROM weeks
""")

# Devices that two channels share, and their leads.
DEVICE_CROSS_CHANNEL_OVERLAP = _with_current("""
, reached AS (SELECT DISTINCT device, channel FROM views WHERE device IS NOT NULL
), pairs(a, b) AS (VALUES ('other', 'search'), ('other', 'social'), ('search', 'social')
), flags AS (
  SELECT a, b, device, bool_or(channel = a) AS in_a, bool_or(channel = b) AS in_b,
         (SELECT COUNT(*) FROM leads WHERE device_id = device) AS n
  FROM pairs JOIN reached ON channel IN (a, b) GROUP BY a, b, device
)
SELECT a AS channel_a, b AS channel_b, COUNT(*) FILTER (WHERE in_a) AS devices_a, COUNT(*) FILTER (WHERE in_b) AS devices_b,
       COUNT(*) FILTER (WHERE in_a AND in_b) AS devices_both, COUNT(*) FILTER (WHERE in_a AND in_b) / COUNT(*)::DOUBLE AS overlap_share,
       COALESCE(SUM(n) FILTER (WHERE in_a), 0) AS leads_a, COALESCE(SUM(n) FILTER (WHERE in_b), 0) AS leads_b,
       COALESCE(SUM(n) FILTER (WHERE in_a AND in_b), 0) AS leads_both
FROM flags GROUP BY 1, 2
""")

# Days without a file, found by listing every expected day.
MISSING_DELIVERIES = r"""
WITH files AS (
  SELECT 'google_feed' AS source_table, feed_file AS file FROM google_feed UNION SELECT 'facebook_feed', feed_file FROM facebook_feed
  UNION SELECT 'pageview_log', log_file FROM pageview_log UNION SELECT 'lead_funnel', export_file FROM lead_funnel
), cut AS (
  SELECT source_table, file, regexp_extract(file, '(^|[^0-9])(\d{4}-\d{2}-\d{2}|\d{8})([^0-9]|$)', 2) AS written FROM files
), days AS (
  SELECT DISTINCT source_table, replace(file, written, '') AS series,
         TRY_CAST(regexp_replace(written, '^(\d{4})-?(\d{2})-?(\d{2})$', '\1-\2-\3') AS DATE) AS day
  FROM cut WHERE written <> ''
), expected AS (
  SELECT source_table, series, CAST(unnest(generate_series(MIN(day), ANY_VALUE(latest), INTERVAL 1 DAY)) AS DATE) AS day
  FROM days JOIN (SELECT source_table, MAX(day) AS latest FROM days GROUP BY 1) USING (source_table) GROUP BY 1, 2
), missing AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY source_table, series ORDER BY day) AS INTEGER) AS run
  FROM expected ANTI JOIN days USING (source_table, series, day)
)
SELECT source_table, series, strftime(MIN(day), '%Y-%m-%d') AS gap_start, strftime(MAX(day), '%Y-%m-%d') AS gap_end, COUNT(*) AS days
FROM missing GROUP BY source_table, series, run
"""

REFERENCE_SQL = {
    "ingest_google_ads": RAW_GOOGLE_ADS,
    "ingest_facebook_ads": RAW_FACEBOOK_ADS,
    "ingest_pageviews": RAW_PAGEVIEWS,
    "ingest_lead_funnel": RAW_LEAD_FUNNEL,
    "most_expensive_campaign": MOST_EXPENSIVE_CAMPAIGN,
    "most_profitable_campaign": MOST_PROFITABLE_CAMPAIGN,
    "most_effective_clicks": MOST_EFFECTIVE_CLICKS,
    "most_effective_leads": MOST_EFFECTIVE_LEADS,
    "duplicate_deliveries": DUPLICATE_DELIVERIES,
    "clean_pageviews": CLEAN_PAGEVIEWS,
    "upsert_google_costs": UPSERT_GOOGLE_COSTS,
    "upsert_facebook_costs": UPSERT_FACEBOOK_COSTS,
    "upsert_lead_states": UPSERT_LEAD_STATES,
    "campaign_spend": CAMPAIGN_SPEND,
    "daily_spend_by_channel": DAILY_SPEND_BY_CHANNEL,
    "paid_share_by_day": PAID_SHARE_BY_DAY,
    "referer_host_traffic": REFERER_HOST_TRAFFIC,
    "daily_active_devices": DAILY_ACTIVE_DEVICES,
    "first_touch_attribution": FIRST_TOUCH_ATTRIBUTION,
    "last_touch_attribution": LAST_TOUCH_ATTRIBUTION,
    "creative_leads": CREATIVE_LEADS,
    "decision_latency_by_month": DECISION_LATENCY_BY_MONTH,
    "creative_clicks": CREATIVE_CLICKS,
    "campaign_name_history": CAMPAIGN_NAME_HISTORY,
    "week_over_week_spend": WEEK_OVER_WEEK_SPEND,
    "funnel_conversion_by_channel": FUNNEL_CONVERSION_BY_CHANNEL,
    "campaign_profit": CAMPAIGN_PROFIT,
    "cost_per_lead_by_campaign": COST_PER_LEAD_BY_CAMPAIGN,
    "sessionize_pageviews": SESSIONIZE_PAGEVIEWS,
    "orphan_view_ids": ORPHAN_VIEW_IDS,
    "linear_attribution": LINEAR_ATTRIBUTION,
    "channel_path_counts": CHANNEL_PATH_COUNTS,
    "rolling_7day_spend": ROLLING_7DAY_SPEND,
    "daily_spend_anomalies": DAILY_SPEND_ANOMALIES,
    "spend_rank_within_channel": SPEND_RANK_WITHIN_CHANNEL,
    "restatement_changes": RESTATEMENT_CHANGES,
    "unviewed_spend": UNVIEWED_SPEND,
    "cross_channel_campaign_ids": CROSS_CHANNEL_CAMPAIGN_IDS,
    "view_to_registration_latency": VIEW_TO_REGISTRATION_LATENCY,
    "session_summary_by_channel": SESSION_SUMMARY_BY_CHANNEL,
    "time_decay_attribution": TIME_DECAY_ATTRIBUTION,
    "top_devices_by_views": TOP_DEVICES_BY_VIEWS,
    "ingest_new_landing_files": INGEST_NEW_LANDING_FILES,
    "conform_to_serving_schema": CONFORM_TO_SERVING_SCHEMA,
    "url_id_anomalies": URL_ID_ANOMALIES,
    "campaign_daily_performance": CAMPAIGN_DAILY_PERFORMANCE,
    "quarantine_bad_lines": QUARANTINE_BAD_LINES,
    "creative_fatigue": CREATIVE_FATIGUE,
    "monthly_spend_close": MONTHLY_SPEND_CLOSE,
    "campaign_return_on_spend": CAMPAIGN_RETURN_ON_SPEND,
    "device_cross_channel_overlap": DEVICE_CROSS_CHANNEL_OVERLAP,
    "missing_deliveries": MISSING_DELIVERIES,
}
