SELECT tenant, tapahtumaid, arg_min(tapahtumaid, id) OVER alike AS original_tapahtumaid,
    count(*) OVER alike AS group_size, pvm, paino
FROM weighing_history
WHERE asiakasnro IS NOT NULL AND pvm IS NOT NULL AND kello IS NOT NULL AND nimike IS NOT NULL AND paino IS NOT NULL
WINDOW alike AS (PARTITION BY tenant, asiakasnro, pvm, kello, nimike, paino)
QUALIFY id > min(id) OVER alike
