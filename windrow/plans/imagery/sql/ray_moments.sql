-- The list of gates of every distinct ray and moment.
SELECT * EXCLUDE (reflectivity, velocity, spectrum_width), unnest([
    {moment: 'reflectivity', long_name: 'Reflectivity', unit: 'dBZ', gates: reflectivity},
    {moment: 'radial_velocity', long_name: 'Radial Velocity', unit: 'm/s', gates: velocity},
    {moment: 'spectrum_width', long_name: 'Spectrum Width', unit: 'm/s', gates: spectrum_width}
], max_depth := 2)
FROM (SELECT DISTINCT * FROM radar_rays)
