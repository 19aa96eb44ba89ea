SELECT attempt_id,
       CASE WHEN proxy_user IS NOT NULL THEN proxy_user
            WHEN disable_proxy THEN NULL
            ELSE user_name END AS run_as,
       '{' || concat_ws(',',
           '"kind":"spark"',
           '"proxyUser":' || to_json(run_as),
           '"jars":[' || to_json(jar_path) || ']',
           '"conf":{' || concat_ws(',',
               '"spark.driver.memory":' || to_json(driver_memory),
               '"spark.executor.memory":' || to_json(executor_memory),
               '"spark.executor.instances":"' || num_executors || '"',
               '"spark.executor.cores":"' || executor_cores || '"',
               '"spark.yarn.queue":' || to_json(queue_name)) || '}',
           '"driverMemory":' || to_json(driver_memory),
           '"executorMemory":' || to_json(executor_memory),
           '"numExecutors":' || num_executors,
           '"executorCores":' || executor_cores,
           '"queue":' || to_json(queue_name)) || '}' AS request_body
FROM connect_attempts
WHERE user_name <> '' AND master_url <> '' AND jar_path <> ''
