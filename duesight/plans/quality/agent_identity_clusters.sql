-- Agents joined by chains of shared employee codes. A label spreads for as long as it lowers another.
WITH RECURSIVE held AS (
    SELECT *, min(agent_id) OVER code AS first_holder, count(employee_code) OVER code AS holders
    FROM (SELECT DISTINCT agent_id, employee_code FROM agents WHERE agent_id IS NOT NULL)
    WINDOW code AS (PARTITION BY employee_code)
), links(one, other) AS (
    SELECT agent_id, first_holder FROM held WHERE holders > 1
    UNION SELECT first_holder, agent_id FROM held WHERE holders > 1
), labels(agent_id, cluster_id) USING KEY (agent_id) AS (
    SELECT DISTINCT agent_id, agent_id FROM held
    UNION ALL
    SELECT other, min(sender.cluster_id)
    FROM labels sender JOIN links ON one = sender.agent_id JOIN recurring.labels receiver ON receiver.agent_id = other
    WHERE sender.cluster_id < receiver.cluster_id GROUP BY other
), clusters AS (
    SELECT cluster_id, count(DISTINCT agent_id) AS cluster_agents, count(DISTINCT employee_code) AS cluster_codes
    FROM labels JOIN held USING (agent_id) GROUP BY cluster_id
)
SELECT agent_id, cluster_id, cluster_agents, cluster_codes, count(employee_code) AS own_codes,
    count(*) FILTER (holders > 1) AS shared_codes
FROM held JOIN labels USING (agent_id) JOIN clusters USING (cluster_id) GROUP BY ALL
